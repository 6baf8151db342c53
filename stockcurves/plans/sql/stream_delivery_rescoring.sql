WITH merged AS MATERIALIZED (${merge_curve_deliveries})
SELECT * FROM (
    WITH curves AS (FROM merged), ${scoring}
    SELECT location, week_start, score, count(delivery_id) AS delivered_curves
    FROM scores JOIN attached USING (location, week_start)
    GROUP BY ALL
)
