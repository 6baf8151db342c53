WITH ${scoring}
SELECT location, week_start, profile_id AS consumption_profile_curve_id, t AS x,
    if(product_count > 0, ratio, NULL) AS ratio
FROM minutes
