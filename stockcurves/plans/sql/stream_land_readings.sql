WITH ${readings}
SELECT DISTINCT reading_id, if(t IS NULL, 'rejected', 'landed') AS status,
    feed.location, feed.product, week_start, t AS x, feed.units
FROM stock_readings AS feed LEFT JOIN readings USING (reading_id)
