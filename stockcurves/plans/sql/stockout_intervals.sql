WITH ${scoring},
runs AS (
    SELECT *, count(*) FILTER (stock >= 1) OVER (PARTITION BY inventory_curve_id ORDER BY x) AS run
    FROM stock_knots
),
minutes_out AS (
    SELECT inventory_curve_id, run, unnest(range(x, next_x))::INT AS t
    FROM runs
    WHERE stock IS NULL OR stock < 1
)
SELECT location, week_start, product, inventory_curve_id, min(t) AS from_minute,
    max(t) AS to_minute, round(sum(demand), 9) AS missed_demand
FROM scored_inventory
JOIN minutes_out USING (inventory_curve_id)
JOIN minute_demand USING (profile_id, t)
GROUP BY location, week_start, product, inventory_curve_id, run
