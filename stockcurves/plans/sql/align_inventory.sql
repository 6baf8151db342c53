WITH ${scoring},
grid AS (
    SELECT location, week_start, t, inventory_curve_id, product, consumption_profile_curve_id
    FROM accepted_inventory
    JOIN (SELECT DISTINCT location, week_start, unnest(x) AS t FROM accepted_inventory)
        USING (location, week_start)
)
SELECT grid.* RENAME (t AS x), stock AS y
FROM grid
ASOF JOIN stock_knots ON grid.inventory_curve_id = stock_knots.inventory_curve_id AND t >= x
