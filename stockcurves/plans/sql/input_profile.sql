SELECT
    (SELECT count(*) FROM (SELECT DISTINCT location FROM menu_days)) AS locations,
    (SELECT count(*) FROM (SELECT DISTINCT week_start FROM curves)) AS weeks,
    (SELECT count(*) FROM menu_days) AS menu_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (menu_date) FROM menu_days)) AS menu_entries,
    (SELECT count(*) FROM curves) AS curve_rows,
    (SELECT coalesce(sum(len(x)), 0)::BIGINT FROM curves) AS knots
