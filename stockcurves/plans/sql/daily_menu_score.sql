WITH ${scoring}, ${dated_menu},
offers AS (
    SELECT DISTINCT location, week_start, profile_id, inventory_curve_id, dated_menu.product,
        day AS service_date, day - week_start AS day_index
    FROM scored_inventory JOIN dated_menu USING (location, inventory_curve_id)
    WHERE day - week_start BETWEEN 0 AND 6
),
curve_days AS (
    SELECT location, week_start, service_date, inventory_curve_id, product,
        sum(demand) AS demand, sum(if(in_stock, demand, 0)) AS served
    FROM offers
    JOIN (SELECT *, t // 1440 AS day_index FROM minute_stock) USING (inventory_curve_id, day_index)
    JOIN minute_demand USING (profile_id, t)
    GROUP BY location, week_start, service_date, inventory_curve_id, product
)
SELECT location, week_start, service_date, count(DISTINCT product) AS product_count,
    if(max(demand) >= 1e-6, sum(served) / max(demand) / product_count, NULL) AS day_score
FROM curve_days
GROUP BY location, week_start, service_date
HAVING product_count > 0
