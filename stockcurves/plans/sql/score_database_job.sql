${weekly_service_score}
