SELECT * FROM (${weekly_service_score}) WHERE location = 'Quillmere Market Hall'
