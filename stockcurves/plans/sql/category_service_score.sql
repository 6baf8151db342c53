WITH ${scoring},
categorised AS (
    SELECT location, week_start, product, inventory_curve_id,
        coalesce(category, 'unknown') AS category
    FROM scored_inventory LEFT JOIN products USING (product)
    WHERE product IS NOT NULL
),
counts AS (
    SELECT location, week_start, category, count(DISTINCT product) AS product_count
    FROM categorised
    GROUP BY ALL
),
served AS (
    SELECT location, week_start, category, sum(if(in_stock, share / 60, 0)) AS served
    FROM categorised
    JOIN (SELECT *, t // 60 AS hour_of_week FROM minute_stock) USING (inventory_curve_id)
    JOIN (${category_demand_profiles}) USING (location, category, hour_of_week)
    GROUP BY ALL
)
SELECT location, week_start, category, product_count, served / product_count AS category_score
FROM counts LEFT JOIN served USING (location, week_start, category)
