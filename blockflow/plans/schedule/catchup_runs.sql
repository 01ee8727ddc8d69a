WITH runs AS (
    SELECT series_id, run_date, list(task_key) AS tried,
        list(CASE WHEN status = 'success' THEN task_key ELSE '' END) AS done
    FROM ${scheduled_days}
    LEFT JOIN (SELECT * FROM task_runs WHERE workflow = 'grid_daily') USING (series_id, run_date)
    GROUP BY ALL
), unfinished AS (
    SELECT *, CASE WHEN list_contains(done, 'load') THEN 'notify' ELSE 'load' END AS resume_at
    FROM runs
    WHERE NOT list_has_all(done, ['load', 'notify'])
)
SELECT series_id, run_date, resume_at,
    len(list_filter(tried, lambda task: task = resume_at)) AS tries
FROM unfinished
