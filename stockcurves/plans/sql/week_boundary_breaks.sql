WITH ${scoring},
ends AS (
    SELECT location, product, week_start, inventory_curve_id,
        max(stock) FILTER (x = 0) AS opening_stock,
        max(stock) FILTER (x = 10079) AS closing_stock
    FROM scored_inventory JOIN stock_knots USING (inventory_curve_id)
    GROUP BY ALL
)
SELECT location, product, later.week_start, earlier.inventory_curve_id AS previous_curve_id,
    later.inventory_curve_id, earlier.closing_stock, later.opening_stock
FROM ends AS earlier JOIN ends AS later USING (location, product)
WHERE later.week_start = earlier.week_start + 7 AND earlier.closing_stock != later.opening_stock
