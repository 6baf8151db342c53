WITH ${scoring},
runs AS (
    SELECT location, week_start, min(t) AS from_minute, max(t) AS to_minute, ratio,
        sum(demand) AS demand
    FROM (
        SELECT *, t - row_number() OVER (PARTITION BY profile_id, ratio ORDER BY t) AS run
        FROM minutes
    )
    GROUP BY location, week_start, ratio, run
)
SELECT location, week_start, from_minute, to_minute, ratio,
    coalesce(sum(demand) OVER earlier, 0) / sum(demand) OVER week AS share_from,
    sum(demand) OVER (week ORDER BY from_minute) / sum(demand) OVER week AS share_to
FROM runs
WINDOW week AS (PARTITION BY location, week_start),
    earlier AS (week ORDER BY from_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY sum(demand) OVER week > 0
