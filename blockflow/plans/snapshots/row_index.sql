SELECT series_id, run_start,
    row_number() OVER (PARTITION BY series_id, run_start ORDER BY fetched_at, request_id, pos) - 1
        AS row_index,
    from_date, to_date, COLUMNS('intensity_')
FROM ${typed_records}
WHERE fault IS NULL
