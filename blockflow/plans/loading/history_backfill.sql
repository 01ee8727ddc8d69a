WITH asked AS (
    SELECT series_id, base_url, DATE '2024-02-24' - 180 + 31 * unnest(range(6))::INT AS first_day
    FROM grid_series
)
SELECT asked.series_id, from_date, to_date, COLUMNS('intensity_')
FROM asked
JOIN ${recorded_answers} answers
    ON url = base_url || '/stats/' || first_day || 'T00:00Z/' || (first_day + 30) || 'T23:59Z/24'
JOIN ${typed_records} records USING (request_id)
WHERE fault IS NULL
