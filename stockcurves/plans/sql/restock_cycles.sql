WITH ${scoring},
moves AS (
    SELECT *, lag(stock) OVER (PARTITION BY inventory_curve_id ORDER BY x) AS stock_before
    FROM stock_knots
),
restocks AS (
    SELECT inventory_curve_id, x AS restock_minute, stock_before, stock AS stock_after,
        lead(x, 1, 10080) OVER (PARTITION BY inventory_curve_id ORDER BY x) AS next_restock
    FROM moves
    WHERE stock > stock_before AND stock >= 1
)
SELECT location, week_start, product, inventory_curve_id, restock_minute, stock_before, stock_after,
    (SELECT min(x) FROM stock_knots AS later
     WHERE later.inventory_curve_id = restocks.inventory_curve_id
        AND x > restock_minute AND x < next_restock AND stock < 1) AS sold_out_minute
FROM restocks JOIN scored_inventory USING (inventory_curve_id)
