WITH ${scoring}
SELECT location, week_start, min(t) AS from_minute, max(t) AS to_minute,
    min(ratio) AS lowest_ratio, round(sum(demand), 9) AS demand
FROM (
    SELECT *, t - row_number() OVER (PARTITION BY profile_id ORDER BY t) AS run
    FROM minutes
    WHERE ratio < 0.75
)
GROUP BY location, week_start, run
