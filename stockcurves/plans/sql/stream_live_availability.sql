WITH ${readings},
shelves AS (
    SELECT * FROM readings
    QUALIFY week_start = max(week_start) OVER (PARTITION BY location)
        AND row_number()
            OVER (PARTITION BY location, product ORDER BY read_at DESC, reading_id DESC) = 1
)
SELECT location, week_start, max(read_at) AS as_of, count(*) AS product_count,
    count(*) FILTER (units >= 1) AS in_stock, in_stock / product_count AS ratio
FROM shelves
GROUP BY location, week_start
