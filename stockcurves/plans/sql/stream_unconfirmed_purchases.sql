WITH ${sales}, ${readings}
SELECT purchase_id, location, product, bought_at
FROM sales
WHERE NOT EXISTS (
    FROM readings
    WHERE readings.location = sales.location AND readings.product = sales.product
        AND read_at BETWEEN bought_at AND bought_at + INTERVAL 5 MINUTE)
