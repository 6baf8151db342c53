WITH ${scoring}
SELECT location, week_start, score FROM scores
