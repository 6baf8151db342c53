WITH ${scoring},
losses AS (
    SELECT inventory_curve_id, count(*) AS minutes_out, sum(demand / product_count) AS loss
    FROM scored_inventory
    JOIN minute_stock USING (inventory_curve_id)
    JOIN minute_demand USING (profile_id, t)
    WHERE NOT in_stock
    GROUP BY inventory_curve_id
)
SELECT product, count(*) AS curve_count, count(DISTINCT location) AS locations,
    coalesce(sum(minutes_out), 0)::BIGINT AS minutes_out,
    round(coalesce(sum(loss), 0), 9) AS score_loss
FROM scored_inventory LEFT JOIN losses USING (inventory_curve_id)
WHERE product IS NOT NULL
GROUP BY product
