WITH staged_menu AS (
    SELECT COLUMNS(*)::VARCHAR FROM menu_days
),
staged_curves AS (
    SELECT curve_id::VARCHAR AS curve_id, curve_type, week_start,
        replace(translate(COLUMNS(['x', 'y']), '[] ', '{}'), 'None', 'NULL')
    FROM curve_deliveries
),
cells AS (
    SELECT 'menu' AS table_name, *
    FROM staged_menu UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'curves', *
    FROM staged_curves UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(sum(length(value)), 0)::BIGINT AS characters
FROM cells
GROUP BY ALL
