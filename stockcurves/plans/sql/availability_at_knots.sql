SELECT location, week_start, x,
    count(*) FILTER (y >= 1) AS in_stock,
    count(DISTINCT product) AS product_count,
    in_stock / nullif(product_count, 0) AS ratio
FROM (${align_inventory})
GROUP BY location, week_start, x
