-- From menu and curves to stock, ratio and demand at every minute, and on to the weekly scores.
entries AS (
    SELECT DISTINCT location, product, inventory_curve_id, consumption_profile_curve_id
    FROM menu_days
    WHERE location IS NOT NULL
),
claims AS (
    SELECT location, product, consumption_profile_curve_id,
        inventory_curve_id AS curve_id, 'inventory' AS curve_type
    FROM entries
    UNION ALL
    SELECT DISTINCT location, NULL, consumption_profile_curve_id,
        consumption_profile_curve_id, 'consumption_profile'
    FROM entries
),
attached AS (
    SELECT *,
        len(${broken_rules}) > 0 AS malformed,
        count(*) OVER (PARTITION BY curve_id, curve_type) > 1 AS reused
    FROM claims JOIN curves USING (curve_id, curve_type)
    WHERE week_start IS NOT NULL
),
location_weeks AS (
    SELECT location, week_start,
        bool_or(malformed) AS malformed_curve,
        bool_or(reused) AS reused_id,
        count(DISTINCT curve_id) FILTER (curve_type != 'inventory') > 1 AS several_profiles,
        malformed_curve OR reused_id OR several_profiles AS faulty,
        max(curve_id) FILTER (curve_type != 'inventory') AS profile_id,
        count(*) FILTER (curve_type = 'inventory') AS inventory_curves,
        count(DISTINCT product) AS product_count
    FROM attached
    GROUP BY location, week_start
),
scored_weeks AS (
    SELECT location, week_start, profile_id, inventory_curves, product_count
    FROM location_weeks
    WHERE NOT faulty AND profile_id IS NOT NULL
),
accepted_inventory AS (
    SELECT location, week_start, product, curve_id AS inventory_curve_id,
        consumption_profile_curve_id, profile_id, product_count, x, y
    FROM attached JOIN location_weeks USING (location, week_start)
    WHERE curve_type = 'inventory' AND NOT faulty
),
scored_inventory AS (
    SELECT location, week_start, product, inventory_curve_id, profile_id, product_count
    FROM accepted_inventory
    WHERE profile_id IS NOT NULL
),
stock_knots AS (
    SELECT inventory_curve_id, x,
        last_value(if(isfinite(y), y, NULL) IGNORE NULLS) OVER curve AS stock,
        lead(x, 1, 10080) OVER curve AS next_x
    FROM (SELECT inventory_curve_id, unnest(x) AS x, unnest(y) AS y FROM accepted_inventory)
    WINDOW curve AS (PARTITION BY inventory_curve_id ORDER BY x)
),
minute_stock AS NOT MATERIALIZED (
    SELECT inventory_curve_id, unnest(range(x, next_x))::INT AS t, stock,
        coalesce(stock >= 1, false) AS in_stock
    FROM stock_knots
),
minute_in_stock AS (
    SELECT location, week_start, t, count(*) FILTER (stock >= 1) AS in_stock
    FROM (
        SELECT location, week_start, unnest(range(stock_knots.x, next_x))::INT AS t, stock
        FROM accepted_inventory JOIN stock_knots USING (inventory_curve_id)
    )
    GROUP BY location, week_start, t
),
demand_segments AS (
    SELECT profile_id, x AS x0, y AS y0,
        lead(x, 1, 10080) OVER curve AS x1, lead(y, 1, y) OVER curve AS y1
    FROM (
        SELECT profile_id, unnest(x) AS x, unnest(y) AS y
        FROM attached JOIN scored_weeks USING (location, week_start)
        WHERE curve_type != 'inventory'
    )
    WHERE isfinite(y)
    WINDOW curve AS (PARTITION BY profile_id ORDER BY x)
),
minute_demand AS (
    SELECT profile_id, t, y0 + (y1 - y0) * (t - x0) / (x1 - x0) AS demand
    FROM (SELECT *, unnest(range(x0, x1))::INT AS t FROM demand_segments)
),
minutes AS (
    SELECT location, week_start, profile_id, product_count, t, demand,
        if(product_count > 0, in_stock / product_count, 0) AS ratio
    FROM scored_weeks
    JOIN minute_demand USING (profile_id)
    LEFT JOIN minute_in_stock USING (location, week_start, t)
),
scores AS (
    SELECT location, week_start, sum(ratio * demand) AS score
    FROM minutes
    GROUP BY location, week_start
)
