WITH ${scoring}
SELECT location, week_start, profile_id AS consumption_profile_curve_id, t AS x, demand
FROM scored_weeks JOIN minute_demand USING (profile_id)
