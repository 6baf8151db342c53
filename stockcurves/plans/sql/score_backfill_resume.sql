WITH ${scoring}
SELECT location, week_start, score,
    if(dense_rank() OVER (ORDER BY week_start) <= count(DISTINCT week_start) OVER () // 2, 1, 2)
        AS run_number
FROM scores
