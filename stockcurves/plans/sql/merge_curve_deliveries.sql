WITH winners AS (${stream_latest_curves})
SELECT curve_id, curve_type, week_start, x, ${finite_y} AS y, NULL::BIGINT AS delivery_id
FROM curves ANTI JOIN winners USING (curve_id)
UNION ALL
SELECT curve_id, curve_type, week_start, x, y, delivery_id FROM winners
