WITH ${scoring},
typical_minutes AS (
    SELECT location, t, avg(demand) AS plain,
        if(sum(ratio) > 0, sum(ratio * demand) / sum(ratio), avg(demand)) AS corrected
    FROM minutes
    GROUP BY location, t
),
hours AS (
    SELECT location, t // 60 AS hour_of_week, sum(plain) AS plain, sum(corrected) AS corrected
    FROM typical_minutes
    GROUP BY ALL
)
SELECT location, hour_of_week,
    if(sum(plain) OVER week > 0, plain / sum(plain) OVER week, NULL) AS plain_share,
    if(sum(corrected) OVER week > 0, corrected / sum(corrected) OVER week, NULL) AS corrected_share
FROM hours
WINDOW week AS (PARTITION BY location)
