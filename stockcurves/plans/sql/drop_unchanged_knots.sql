WITH sound AS MATERIALIZED (
    SELECT row_number() OVER () AS curve_row, *, len(x)::INT AS knots_before
    FROM curves
    WHERE curve_type = 'inventory' AND len(${broken_rules}) = 0
),
filled AS (
    SELECT * REPLACE (last_value(if(isfinite(y), y, NULL) IGNORE NULLS)
        OVER (PARTITION BY curve_row ORDER BY x) AS y)
    FROM (SELECT * REPLACE (unnest(x) AS x, unnest(y) AS y) FROM sound)
),
changes AS (
    SELECT * FROM filled
    QUALIFY x IN (0, 10079) OR y IS DISTINCT FROM lag(y) OVER (PARTITION BY curve_row ORDER BY x)
)
SELECT curve_id, week_start, knots_before, list(x ORDER BY x) AS x, list(y ORDER BY x) AS y
FROM changes
GROUP BY curve_row, curve_id, week_start, knots_before
