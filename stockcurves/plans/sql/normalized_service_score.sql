WITH ${scoring}
SELECT location, week_start,
    if(sum(demand) > 0, sum(ratio * demand) / sum(demand), NULL) AS normalized_score,
    avg(ratio) AS time_average
FROM minutes
GROUP BY location, week_start
