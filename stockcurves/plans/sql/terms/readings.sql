-- The readings that count, once each, with their week and minute.
readings AS (
    SELECT DISTINCT *,
        date_trunc('week', read_at)::DATE AS week_start,
        date_sub('minute', date_trunc('week', read_at), read_at)::INT AS t
    FROM stock_readings
    WHERE location IS NOT NULL AND product IS NOT NULL AND read_at IS NOT NULL
        AND units IS NOT NULL
)
