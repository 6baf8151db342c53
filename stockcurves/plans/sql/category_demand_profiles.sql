WITH ${sales},
hours AS (
    SELECT location, coalesce(category, 'unknown') AS category, t // 60 AS hour_of_week,
        sum(quantity)::BIGINT AS units
    FROM sales LEFT JOIN products USING (product)
    GROUP BY ALL
)
SELECT *, units / sum(units) OVER (PARTITION BY location, category) AS share FROM hours
