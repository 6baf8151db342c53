-- Products and curves in stock at every minute, going by the readings instead of the curve table.
read_knots AS (
    SELECT *, lead(x, 1, 10080) OVER (PARTITION BY location, product, week_start ORDER BY x) AS x1
    FROM (
        SELECT * REPLACE (unnest(x) AS x, unnest(y) AS y) FROM (${inventory_curves_from_readings})
    )
),
read_stock AS (
    SELECT location, week_start, t, count(*) AS product_count, count(*) FILTER (y >= 1) AS in_stock
    FROM (SELECT *, unnest(range(x, x1)) AS t FROM read_knots)
    GROUP BY ALL
)
