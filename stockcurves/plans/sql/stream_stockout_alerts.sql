WITH ${readings}
SELECT reading_id, location, product, read_at AS out_at,
    min(read_at) FILTER (units >= 1)
        OVER (shelf ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS back_at
FROM readings
WINDOW shelf AS (PARTITION BY location, product ORDER BY read_at, reading_id)
QUALIFY units < 1 AND lag(units) OVER shelf >= 1
