WITH ${sales}
SELECT location, date_trunc('hour', bought_at) AS hour_start, count(*) AS purchase_count,
    sum(quantity)::BIGINT AS units
FROM sales
WHERE received_at <= bought_at + INTERVAL 48 HOUR
GROUP BY ALL
