SELECT location, product, inventory_curve_id, consumption_profile_curve_id, week_start, x,
    ${finite_y} AS y,
    count(*) OVER (PARTITION BY curve_id) = 1 AS one_to_one
FROM (SELECT DISTINCT * EXCLUDE (menu_date) FROM menu_days)
JOIN curves ON curve_id = inventory_curve_id AND curve_type = 'inventory'
