WITH ${dated_menu},
counted AS (SELECT *, count(*) AS copies FROM dated_menu GROUP BY ALL)
SELECT menu_date, location, product, inventory_curve_id, consumption_profile_curve_id,
    if(day IS NULL, 'unreadable', 'outside_week') AS problem, copies
FROM counted
WHERE day IS NULL
    OR EXISTS (
        FROM curves
        WHERE curve_type = 'inventory' AND curve_id = inventory_curve_id
            AND day - week_start NOT BETWEEN 0 AND 6)
    OR EXISTS (
        FROM curves
        WHERE curve_type = 'consumption_profile' AND curve_id = consumption_profile_curve_id
            AND day - week_start NOT BETWEEN 0 AND 6)
