WITH ${readings}
SELECT location,
    read_at AS last_read_at,
    lead(read_at) OVER (PARTITION BY location ORDER BY read_at) AS next_read_at,
    date_sub('hour', read_at, coalesce(next_read_at, last_arrival)) AS hours
FROM readings, (SELECT max(received_at) AS last_arrival FROM stock_readings)
QUALIFY hours >= 24
