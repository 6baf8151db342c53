WITH ${scoring}
SELECT week_start,
    (row_number() OVER (week ORDER BY round(score, 9), location))::INT AS position,
    location, score, count(*) OVER week AS locations_scored
FROM scores
WINDOW week AS (PARTITION BY week_start)
QUALIFY position <= 10
