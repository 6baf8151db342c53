WITH ${sales},
weeks AS (SELECT location, week_start, sum(quantity)::BIGINT AS units FROM sales GROUP BY ALL),
hours AS (
    SELECT location, week_start, t // 60 AS hour, sum(quantity) AS sold FROM sales GROUP BY ALL
),
knots AS (
    SELECT location, week_start, units, unnest([60 * hour, 60 * hour + 59])::INT AS t,
        coalesce(sold, 0) / units / 60 AS share
    FROM (SELECT *, unnest(range(168)) AS hour FROM weeks)
    LEFT JOIN hours USING (location, week_start, hour)
)
SELECT location, week_start, units, list(t ORDER BY t) AS x, list(share ORDER BY t) AS y
FROM knots
GROUP BY ALL
