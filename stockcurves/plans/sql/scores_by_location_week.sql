SELECT * FROM (${scores_by_location}) WHERE week_start = DATE '2025-04-07'
