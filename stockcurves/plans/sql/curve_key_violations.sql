WITH located AS (
    SELECT DISTINCT * EXCLUDE (menu_date) FROM menu_days WHERE location IS NOT NULL
),
uses AS (
    SELECT 'menu_inventory' AS rule, inventory_curve_id AS curve_id FROM located
    UNION ALL
    SELECT 'menu_consumption', consumption_profile_curve_id
    FROM (SELECT DISTINCT location, consumption_profile_curve_id FROM located)
    UNION ALL
    SELECT 'curves_inventory', curve_id FROM curves WHERE curve_type = 'inventory'
    UNION ALL
    SELECT 'curves_consumption', curve_id FROM curves WHERE curve_type = 'consumption_profile'
)
SELECT rule, curve_id, count(*) AS occurrences
FROM uses
WHERE curve_id IS NOT NULL
GROUP BY rule, curve_id
HAVING count(*) > 1
