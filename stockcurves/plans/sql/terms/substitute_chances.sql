-- Every chance that a product had of being taken while a member's usual one was not in stock.
visits AS (
    SELECT member_id, location, week_start, product AS chosen,
        date_diff('minute', week_start::TIMESTAMP, visited_at) AS t,
        week_start = (SELECT max(week_start) FROM scored_weeks) AS is_latest, visit_id
    FROM (SELECT DISTINCT *, date_trunc('week', visited_at)::DATE AS week_start FROM member_visits)
    JOIN scored_weeks USING (location, week_start)
    WHERE member_id IS NOT NULL
),
usual_products AS (
    SELECT member_id, chosen AS usual
    FROM visits
    WHERE NOT is_latest AND chosen IS NOT NULL
    GROUP BY member_id, chosen
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, chosen) = 1
),
on_offer AS (
    SELECT DISTINCT visit_id, is_latest, usual, chosen, product
    FROM visits
    JOIN usual_products USING (member_id)
    JOIN scored_inventory USING (location, week_start)
    JOIN stock_knots USING (inventory_curve_id)
    WHERE t >= x AND t < next_x AND stock >= 1 AND product IS NOT NULL
),
substitute_chances AS (
    SELECT usual AS product, on_offer.product AS substitute, is_latest, visit_id,
        chosen IS NOT DISTINCT FROM on_offer.product AS is_taken
    FROM on_offer
    QUALIFY NOT bool_or(on_offer.product = usual) OVER (PARTITION BY visit_id)
)
