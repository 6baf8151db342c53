SELECT location, consumption_profile_curve_id, week_start, x,
    ${finite_y} AS y,
    count(*) OVER (PARTITION BY curve_id) = 1 AS one_to_one
FROM (SELECT DISTINCT location, consumption_profile_curve_id FROM menu_days)
JOIN curves ON curve_id = consumption_profile_curve_id AND curve_type = 'consumption_profile'
