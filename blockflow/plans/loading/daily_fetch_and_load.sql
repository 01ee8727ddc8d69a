SELECT s.series_id, run_date::TIMESTAMP AS run_start,
    intensity_max > 220 OR intensity_index IS NOT DISTINCT FROM 'high' AS is_alert,
    CASE WHEN is_alert THEN 'ALERT! Carbon intensity above normal values!'
        ELSE 'Carbon intensity between normal values'
    END || strftime(from_date, ' (%Y-%m-%dT%H:%MZ)') AS subject,
    'Maximum intensity: ' || intensity_max || chr(10)
        || 'Index: ' || coalesce(intensity_index, 'None') AS body
FROM grid_series s
JOIN ${scheduled_days} schedule USING (series_id)
JOIN ${recorded_answers} answers
    ON url = base_url || '/stats/' || run_date || 'T00:00Z/' || (run_date + 1) || 'T23:59Z/24'
JOIN ${typed_records} records USING (request_id)
WHERE pos = 0 AND fault IS NULL AND intensity_max IS NOT NULL
