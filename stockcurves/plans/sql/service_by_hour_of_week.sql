WITH ${scoring}
SELECT week_start, t // 60 AS hour_of_week, avg(ratio) AS mean_ratio, sum(demand) AS demand,
    sum(ratio * demand) AS served
FROM minutes
GROUP BY week_start, hour_of_week
