WITH ${scoring}
SELECT location, own.week_start, own.score,
    max(other.score) FILTER (own.week_start - other.week_start = 7) AS previous_score,
    count(*) AS recent_weeks, avg(other.score) AS recent_mean
FROM scores AS own JOIN scores AS other USING (location)
WHERE own.week_start - other.week_start BETWEEN 0 AND 21
GROUP BY ALL
