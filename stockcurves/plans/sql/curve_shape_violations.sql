SELECT curve_id, rule, count(*) AS bad_rows
FROM (
    SELECT curve_id, unnest(${broken_rules}) AS rule
    FROM curves
    WHERE curve_type IN ('inventory', 'consumption_profile')
)
GROUP BY curve_id, rule
