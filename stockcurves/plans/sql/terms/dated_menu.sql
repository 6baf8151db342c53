-- The menu with its date as a day, null unless it is written exactly as dd.MM.yyyy.
dated_menu AS (
    SELECT *,
        CASE WHEN regexp_full_match(menu_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                AND menu_date NOT LIKE '%.0000'
            THEN try_strptime(menu_date, '%d.%m.%Y')::DATE END AS day
    FROM menu_days
)
