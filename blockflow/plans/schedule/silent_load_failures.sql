WITH done AS (
    SELECT * FROM task_runs
    WHERE workflow = 'grid_daily' AND status = 'success' AND series_id IS NOT NULL
), silent AS (
    SELECT series_id, run_date FROM done WHERE task_key = 'load'
    EXCEPT
    SELECT series_id, block_day FROM ${daily_blocks}
)
SELECT *,
    EXISTS (
        SELECT 1 FROM done d
        WHERE d.series_id = s.series_id AND d.run_date = s.run_date AND task_key = 'notify'
    ) AS notified,
    (
        SELECT count(*) FROM stats_responses r
        WHERE r.series_id = s.series_id AND job = 'daily' AND status = 200
            AND run_start = s.run_date
    ) AS ok_responses
FROM silent s
