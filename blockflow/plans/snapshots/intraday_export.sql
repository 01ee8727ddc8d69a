SELECT series_id, run_start,
    row_number() OVER (PARTITION BY series_id, run_start ORDER BY fetched_at, request_id, pos) - 1
        AS row_index,
    record ->> '$.from' AS from_text, record ->> '$.to' AS to_text,
    intensity_max, intensity_average, intensity_min, nullif(intensity_index, '') AS intensity_index
FROM ${typed_records}
WHERE job = 'intraday' AND fault IS NULL
