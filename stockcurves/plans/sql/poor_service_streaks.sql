WITH ${scoring},
marked AS (
    SELECT *, round(score, 9) < 0.75 AS poor,
        coalesce(lag(round(score, 9)) OVER weeks < 0.75
                 AND week_start - (lag(week_start) OVER weeks) = 7, false) AS goes_on
    FROM scores
    WINDOW weeks AS (PARTITION BY location ORDER BY week_start)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY location ORDER BY week_start) AS run
    FROM marked
)
SELECT location, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS weeks,
    avg(score) AS mean_score
FROM numbered
WHERE poor
GROUP BY location, run
