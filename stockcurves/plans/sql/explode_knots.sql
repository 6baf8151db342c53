WITH sound AS MATERIALIZED (
    SELECT row_number() OVER () AS curve_row, *
    FROM curves
    WHERE curve_type IN ('inventory', 'consumption_profile') AND len(${broken_rules}) = 0
)
SELECT curve_id, curve_type, week_start, x,
    lead(x, 1, 10080) OVER (PARTITION BY curve_row ORDER BY x) AS next_x,
    if(isfinite(y), y, NULL) AS y
FROM (SELECT * REPLACE (unnest(x) AS x, unnest(y) AS y) FROM sound)
