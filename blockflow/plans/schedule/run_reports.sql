SELECT attempt_id, series_id, 'Airflow reporte ' || workflow || ' ' || run_date AS subject,
    'Tarea ' || task_key || ' ejecutada exitosamente' AS body
FROM task_runs
WHERE status = 'success'
