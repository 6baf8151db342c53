WITH named AS (
    SELECT curve_id, count(*) AS menu_rows
    FROM (
        SELECT unnest(list_distinct([inventory_curve_id, consumption_profile_curve_id])) AS curve_id
        FROM menu_days
    )
    GROUP BY curve_id
)
SELECT curve_id, curve_type, strftime(week_start, '%d.%m.%Y') AS week_start,
    translate(x::VARCHAR, '[] ', '{}') AS x_text,
    ${finite_y} AS y,
    coalesce(menu_rows, 0) AS menu_rows
FROM curves LEFT JOIN named USING (curve_id)
