SELECT series_id, run_date::TIMESTAMP AS run_start, (run_date + 1)::TIMESTAMP AS run_end,
    run_date || 'T00:00Z' AS request_from, (run_date + 1) || 'T23:59Z' AS request_to
FROM ${scheduled_days}
