WITH ${scoring}
SELECT location, week_start, profile_id AS consumption_profile_curve_id,
    unnest(range(10080))::INT AS x
FROM scored_weeks
