WITH last_responses AS (
    SELECT request_id FROM ${classified_responses}
    WHERE job = 'daily' AND records IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, run_start ORDER BY fetched_at DESC, request_id DESC
    ) = 1
)
SELECT series_id, run_start, from_date, intensity_max, intensity_index
FROM ${typed_records} JOIN last_responses USING (request_id)
WHERE pos = 0 AND fault IS NULL
