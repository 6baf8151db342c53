WITH ${scoring},
lenders AS (SELECT location, week_start AS profile_week, profile_id FROM scored_weeks),
borrowers AS (
    SELECT own.location, week_start, product_count, profile_week, lenders.profile_id
    FROM (FROM location_weeks WHERE NOT faulty) AS own
    ASOF LEFT JOIN lenders ON own.location = lenders.location AND week_start >= profile_week
)
SELECT location, week_start, profile_week,
    sum(demand * if(product_count > 0, in_stock / product_count, 0)) AS score
FROM borrowers
LEFT JOIN minute_demand USING (profile_id)
LEFT JOIN minute_in_stock USING (location, week_start, t)
GROUP BY ALL
