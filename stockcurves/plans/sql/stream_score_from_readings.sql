WITH ${scoring}, ${read_stock}
SELECT location, week_start, read_stock.product_count,
    sum(demand * in_stock / read_stock.product_count) AS score
FROM minutes JOIN read_stock USING (location, week_start, t)
GROUP BY ALL
