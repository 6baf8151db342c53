WITH ${scoring}
SELECT ['region_week', 'region', 'week', 'fleet'][grouping(region, week_start) + 1] AS level,
    region, week_start, count(*) AS location_weeks,
    count(*) FILTER (round(score, 9) >= 0.75) AS good_count,
    avg(score) AS mean_score, median(score) AS median_score
FROM (
    SELECT coalesce(region, 'unknown') AS region, week_start, score
    FROM scores LEFT JOIN sites USING (location)
)
GROUP BY CUBE (region, week_start)
HAVING count(*) > 0
