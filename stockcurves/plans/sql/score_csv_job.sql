WITH ${scoring}
SELECT location, strftime(week_start, '%d.%m.%Y') AS week_start, score FROM scores
