SELECT location, week_start, earlier.score AS old_score, later.score,
    CASE
        WHEN earlier.score IS NULL THEN 'inserted'
        WHEN later.score IS NULL THEN 'deleted'
        WHEN abs(later.score - earlier.score) > 1e-9 THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM (${weekly_service_score}) AS earlier
FULL JOIN (${stream_delivery_rescoring}) AS later USING (location, week_start)
