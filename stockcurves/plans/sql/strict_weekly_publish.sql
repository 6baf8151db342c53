WITH ${scoring},
weeks AS (
    SELECT week_start,
        (SELECT count(*) FROM location_weeks AS found
         WHERE faulty AND found.week_start = curves.week_start) AS faulty_locations,
        count(DISTINCT curve_id)
            FILTER (curve_id IN (SELECT curve_id FROM (${curve_key_violations}))) AS faulty_ids
    FROM curves
    WHERE week_start IS NOT NULL
    GROUP BY week_start
)
SELECT weeks.week_start,
    if(faulty_locations + faulty_ids > 0, 'failed', 'published') AS status,
    faulty_locations, faulty_ids, count(score) AS rows_written, sum(score) AS score_sum
FROM weeks
LEFT JOIN scores ON scores.week_start = weeks.week_start AND faulty_locations + faulty_ids = 0
GROUP BY ALL
