SELECT request_id, pos, fetched_at, series_id, from_date, to_date, COLUMNS('intensity_')
FROM ${typed_records}
WHERE fault IS NULL
