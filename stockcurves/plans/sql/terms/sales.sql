-- The purchases that count, once each, with their week and minute.
sales AS (
    SELECT DISTINCT *,
        date_trunc('week', bought_at)::DATE AS week_start,
        date_sub('minute', date_trunc('week', bought_at), bought_at)::INT AS t
    FROM purchases
    WHERE location IS NOT NULL AND product IS NOT NULL AND bought_at IS NOT NULL AND quantity > 0
)
