WITH ${scoring}
SELECT location, week_start,
    sum(demand) AS demand_total,
    max(ratio) AS max_ratio,
    sum(ratio * demand) AS score,
    round(demand_total, 9) BETWEEN 0.98 AND 1.02 AS demand_ok,
    round(max_ratio, 9) <= 1 AS ratio_ok,
    round(score, 9) BETWEEN 0 AND 1.02 AS score_ok
FROM minutes
GROUP BY location, week_start
