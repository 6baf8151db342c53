WITH split AS (
    SELECT 'inventory' AS curve_type, location, week_start, product, inventory_curve_id AS id, x, y
    FROM (${split_inventory_curves})
    UNION ALL
    SELECT 'consumption_profile', location, week_start, NULL, consumption_profile_curve_id, x, y
    FROM (${split_consumption_curves})
),
judged AS (
    SELECT *,
        curve_type = 'inventory' AS is_stock,
        len(${broken_rules}) > 0
            OR count(*) OVER (PARTITION BY curve_type, week_start, id) > 1 AS broken,
        count(*) OVER (PARTITION BY curve_type, week_start, location) > 1 AS several
    FROM split
    WHERE location IS NOT NULL AND week_start IS NOT NULL
),
faults AS (
    SELECT week_start, step, count(DISTINCT location) FILTER (refused) AS faulty_locations
    FROM (
        SELECT week_start, location, unnest(['align', 'interpolate', 'ratio']) AS step,
            unnest([
                is_stock AND broken,
                NOT is_stock AND (broken OR several),
                if(is_stock, broken, several)
            ]) AS refused
        FROM judged
    )
    GROUP BY ALL
),
knots AS (
    SELECT is_stock, location, week_start, product, id, unnest(x) AS t, unnest(y) AS value
    FROM judged
    WHERE NOT broken
),
segments AS (
    SELECT *, lead(t, 1, 10080) OVER curve AS next_t, lead(value, 1, value) OVER curve AS next_value
    FROM knots
    WHERE value IS NOT NULL
    WINDOW curve AS (PARTITION BY is_stock, week_start, id ORDER BY t)
),
aligned AS (
    SELECT week_start,
        last_value(value IGNORE NULLS) OVER (PARTITION BY week_start, id ORDER BY t) AS value
    FROM (SELECT DISTINCT location, week_start, id FROM knots WHERE is_stock)
    JOIN (SELECT DISTINCT location, week_start, t FROM knots WHERE is_stock)
        USING (location, week_start)
    LEFT JOIN (FROM knots WHERE is_stock) USING (location, week_start, id, t)
),
ratios AS (
    SELECT location, week_start, sum(next_t - t) FILTER (value >= 1) / nullif(products, 0) AS value
    FROM (FROM segments WHERE is_stock)
    JOIN (SELECT location, week_start, count(DISTINCT product) AS products FROM judged GROUP BY ALL)
        USING (location, week_start)
    GROUP BY location, week_start, products
),
yielded AS (
    SELECT week_start, 'align' AS step, count(*) AS row_count, sum(value) AS value_sum
    FROM aligned
    GROUP BY ALL
    UNION ALL
    SELECT week_start, 'interpolate', count(*),
        sum(value + (next_value - value) * (minute - t) / (next_t - t))
    FROM (SELECT *, unnest(range(t, next_t)) AS minute FROM segments WHERE NOT is_stock)
    GROUP BY ALL
    UNION ALL
    SELECT week_start, 'ratio', 10080 * count(*), sum(value)
    FROM (FROM judged WHERE NOT is_stock) LEFT JOIN ratios USING (location, week_start)
    GROUP BY ALL
)
SELECT week_start, step, if(faulty_locations > 0, 'refused', 'done') AS status, faulty_locations,
    if(faulty_locations > 0, NULL, coalesce(row_count, 0)) AS row_count,
    if(faulty_locations > 0, NULL, coalesce(value_sum, 0)) AS value_sum
FROM faults LEFT JOIN yielded USING (week_start, step)
