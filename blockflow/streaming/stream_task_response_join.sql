SELECT attempt_id, request_id, t.series_id, t.status AS task_status, r.status AS http_status
FROM task_runs t
LEFT JOIN stats_responses r
    ON job = 'daily' AND r.series_id = t.series_id
        AND fetched_at >= started_at AND fetched_at < started_at + INTERVAL 60 SECOND
WHERE workflow = 'grid_daily' AND task_key = 'load'
    AND t.series_id IS NOT NULL AND started_at IS NOT NULL
