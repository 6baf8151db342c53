WITH ${scoring}, ${sales},
shelves AS (
    SELECT purchase_id, max(stock) AS stock
    FROM sales
    JOIN scored_inventory USING (location, week_start, product)
    JOIN minute_stock USING (inventory_curve_id, t)
    GROUP BY purchase_id
)
SELECT purchase_id, location, week_start, t AS x, ratio, stock
FROM sales LEFT JOIN minutes USING (location, week_start, t) LEFT JOIN shelves USING (purchase_id)
