WITH ${scoring}, ${sales},
moves AS (
    SELECT inventory_curve_id,
        stock - lag(stock) OVER (PARTITION BY inventory_curve_id ORDER BY x) AS move
    FROM stock_knots
),
moved AS (
    SELECT location, week_start, product,
        sum(if(move > 0, move, 0)) AS units_in, sum(if(move < 0, -move, 0)) AS units_out
    FROM scored_inventory JOIN moves USING (inventory_curve_id)
    WHERE product IS NOT NULL
    GROUP BY ALL
),
bought AS (
    SELECT location, week_start, product, sum(quantity)::BIGINT AS units
    FROM sales SEMI JOIN scored_weeks USING (location, week_start)
    GROUP BY ALL
)
SELECT location, week_start, product, units_in, units_out, coalesce(units, 0) AS units_bought,
    units_out - units_bought AS unexplained
FROM moved FULL JOIN bought USING (location, week_start, product)
