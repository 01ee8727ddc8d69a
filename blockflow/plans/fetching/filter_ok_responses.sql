SELECT * EXCLUDE (status, error) FROM stats_responses WHERE status = 200
