SELECT * FROM (${weekly_service_score}) WHERE week_start = DATE '2025-03-17'
