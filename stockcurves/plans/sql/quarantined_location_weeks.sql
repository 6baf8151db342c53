WITH ${scoring}
SELECT location, week_start, malformed_curve, reused_id, several_profiles
FROM location_weeks
WHERE faulty
