WITH ${read_stock},
demand AS (
    SELECT location, week_start, unnest(range(x, x + 60)) AS t, y AS demand
    FROM (
        SELECT * REPLACE (unnest(x) AS x, unnest(y) AS y)
        FROM (${consumption_curves_from_purchases})
    )
    WHERE x % 60 = 0
)
SELECT location, week_start, coalesce(max(product_count), 0) AS product_count,
    coalesce(sum(demand * in_stock / product_count), 0) AS score
FROM demand LEFT JOIN read_stock USING (location, week_start, t)
GROUP BY location, week_start
