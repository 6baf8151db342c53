WITH malformed AS MATERIALIZED (
    SELECT row_number() OVER () AS curve_row, *
    FROM curves
    WHERE curve_type IN ('inventory', 'consumption_profile') AND len(${broken_rules}) > 0
),
kept AS (
    SELECT curve_row, x, arg_max(y, position) AS y
    FROM (
        SELECT curve_row, unnest(x) AS x, unnest(y) AS y, generate_subscripts(x, 1) AS position
        FROM malformed
        WHERE len(x) = len(y)
    )
    WHERE x BETWEEN 0 AND 10079 AND isfinite(y)
    GROUP BY curve_row, x
),
repaired AS (
    SELECT curve_row, list(x ORDER BY x) AS x, list(y ORDER BY x) AS y
    FROM (
        SELECT * FROM kept
        UNION SELECT curve_row, 0, arg_min(y, x) FROM kept GROUP BY curve_row
        UNION SELECT curve_row, 10079, arg_max(y, x) FROM kept GROUP BY curve_row
    )
    GROUP BY curve_row
)
SELECT curve_id, curve_type, week_start,
    if(repaired.x IS NULL, 'unrepairable', 'repaired') AS status, repaired.x, repaired.y
FROM malformed LEFT JOIN repaired USING (curve_row)
