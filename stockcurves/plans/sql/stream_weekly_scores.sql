WITH ${scoring}
SELECT location, week_start, inventory_curves, score
FROM scores JOIN scored_weeks USING (location, week_start)
