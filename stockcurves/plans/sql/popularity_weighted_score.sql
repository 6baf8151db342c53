WITH ${scoring}, ${sales},
weighted AS (
    SELECT profile_id, inventory_curve_id, weight
    FROM scored_inventory
    JOIN (SELECT location, product, sum(quantity) AS weight FROM sales GROUP BY ALL)
        USING (location, product)
),
totals AS (SELECT profile_id, sum(weight)::BIGINT AS total FROM weighted GROUP BY profile_id),
served AS (
    SELECT profile_id, sum(if(in_stock, demand * weight, 0)) AS served
    FROM weighted
    JOIN minute_stock USING (inventory_curve_id)
    JOIN minute_demand USING (profile_id, t)
    GROUP BY profile_id
)
SELECT location, week_start, coalesce(total, 0) AS total_weight, served / total AS weighted_score
FROM scored_weeks LEFT JOIN totals USING (profile_id) LEFT JOIN served USING (profile_id)
