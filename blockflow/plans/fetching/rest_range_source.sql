SELECT range_id, pos, requests.series_id, from_date, to_date, COLUMNS('intensity_')
FROM ${bounded_requests} requests
JOIN ${recorded_answers} answers USING (url)
JOIN ${typed_records} records USING (request_id)
WHERE fault IS NULL
