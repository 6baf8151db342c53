WITH ${scoring}, ${sales}, ${dated_menu},
offers AS (
    SELECT DISTINCT inventory_curve_id AS offered_id, day FROM dated_menu WHERE location IS NOT NULL
),
missed AS (
    SELECT location, product, week_start,
        least(greatest(sum(if(in_stock OR day IS NULL, 0, demand)) / sum(demand), 0), 1)
            AS missed_share,
        least(greatest(sum(if(in_stock OR day IS NOT NULL, 0, demand)) / sum(demand), 0), 1)
            AS off_menu_share
    FROM scored_inventory
    JOIN minute_stock USING (inventory_curve_id)
    JOIN minute_demand USING (profile_id, t)
    LEFT JOIN offers ON offered_id = inventory_curve_id AND day = week_start + t // 1440
    WHERE product IS NOT NULL
    GROUP BY ALL
    HAVING sum(demand) > 0
),
shelves AS (
    SELECT *,
        sum(units_sold) OVER shelf
            / greatest(sum(1 - missed_share - off_menu_share) OVER shelf, 0.2) AS rate
    FROM (
        SELECT missed.*, coalesce(sum(quantity), 0)::BIGINT AS units_sold
        FROM missed LEFT JOIN sales USING (location, product, week_start)
        GROUP BY ALL
    )
    WINDOW shelf AS (PARTITION BY location, product)
)
SELECT location, product, week_start, units_sold, missed_share,
    rate * missed_share AS units_lost,
    units_lost * price_cents AS revenue_lost_cents,
    off_menu_share,
    rate * off_menu_share AS off_menu_units
FROM shelves LEFT JOIN products USING (product)
