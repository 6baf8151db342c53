SELECT curve_id, delivery_id, curve_type, week_start, x, y,
    count(*) OVER (PARTITION BY curve_id) AS versions
FROM (${decode_curve_deliveries})
JOIN (SELECT DISTINCT delivery_id, delivered_at FROM curve_deliveries) USING (delivery_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY curve_id ORDER BY delivered_at DESC, delivery_id DESC) = 1
