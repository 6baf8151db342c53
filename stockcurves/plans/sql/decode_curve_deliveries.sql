WITH deliveries AS (SELECT DISTINCT * FROM curve_deliveries),
list_texts AS (
    SELECT delivery_id, side, E' \t\n\f\r' || chr(11) AS blanks, trim(text, blanks) AS list_text
    FROM (UNPIVOT deliveries ON x, y INTO NAME side VALUE text)
),
list_elements AS (
    SELECT delivery_id, side,
        if(trim(list_text[2:-2], blanks) = '', [],
           list_transform(split(list_text[2:-2], ','), lambda item: trim(item, blanks))) AS items
    FROM list_texts
    WHERE list_text[1] || list_text[-1] IN ('[]', '{}')
),
lists AS (
    SELECT delivery_id, side, list_transform(items, lambda item: try_cast(item AS DOUBLE)) AS list
    FROM list_elements
    WHERE len(list_filter(items, lambda item: NOT regexp_full_match(
        item, 'None|NULL|null|NaN|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) = 0
),
decoded AS (
    SELECT delivery_id, curve_id, curve_type,
        CASE WHEN regexp_full_match(week_start, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                AND week_start NOT LIKE '%.0000'
            THEN try_strptime(week_start, '%d.%m.%Y')::DATE END AS week_start,
        list_transform(xs.list, lambda t: if(t = floor(t), try_cast(t AS INT), NULL)) AS x,
        ys.list AS y
    FROM deliveries
    LEFT JOIN (FROM lists WHERE side = 'x') AS xs USING (delivery_id)
    LEFT JOIN (FROM lists WHERE side = 'y') AS ys USING (delivery_id)
)
SELECT delivery_id, curve_id, curve_type,
    CASE
        WHEN curve_id IS NULL OR curve_type IS NULL
            OR curve_type NOT IN ('inventory', 'consumption_profile') THEN 'bad_key'
        WHEN week_start IS NULL THEN 'bad_week'
        WHEN x IS NULL OR y IS NULL THEN 'bad_list'
        WHEN len(${broken_rules}) > 0 THEN 'bad_shape'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', week_start, NULL) AS week_start,
    if(status = 'ok', x, NULL) AS x,
    if(status = 'ok', ${finite_y}, NULL) AS y
FROM decoded
