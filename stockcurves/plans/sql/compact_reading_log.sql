WITH ${readings},
placed AS (
    SELECT *,
        row_number() OVER shelf AS place,
        week_start > max(week_start) OVER () - 14
            OR lag(units) OVER shelf IS DISTINCT FROM units
            OR lead(units) OVER shelf IS NULL AS stays
    FROM readings
    WINDOW shelf AS (PARTITION BY location, product, week_start ORDER BY read_at, reading_id)
)
SELECT reading_id, location, product, week_start, read_at, units,
    lead(place, 1, place + 1) OVER (PARTITION BY location, product, week_start ORDER BY place)
        - place AS stands_for
FROM placed
WHERE stays
