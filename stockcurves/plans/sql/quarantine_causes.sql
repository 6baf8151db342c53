WITH ${scoring}
SELECT location, week_start, product, curve_id, curve_type,
    bool_or(malformed) AS malformed_curve, bool_or(reused) AS reused_id
FROM attached
WHERE malformed OR reused
GROUP BY ALL
