WITH ${readings},
knots AS (
    SELECT location, product, week_start, t, arg_max(units, (read_at, reading_id)) AS units
    FROM readings
    GROUP BY ALL
),
weeks AS (
    SELECT location, product, week_start, min(t) AS first_t, max(t) AS last_t,
        arg_max(units, t) AS closing,
        lag(arg_max(units, t)) OVER (PARTITION BY location, product ORDER BY week_start) AS opening
    FROM knots
    GROUP BY location, product, week_start
)
SELECT location, product, week_start, list(t ORDER BY t) AS x, list(units::DOUBLE ORDER BY t) AS y
FROM (
    SELECT * FROM knots
    UNION ALL SELECT location, product, week_start, 0, opening FROM weeks WHERE first_t > 0
    UNION ALL SELECT location, product, week_start, 10079, closing FROM weeks WHERE last_t < 10079
)
GROUP BY ALL
