SELECT series_id, from_date, to_date,
    intensity_max > 220 OR intensity_index IS NOT DISTINCT FROM 'high' AS is_alert,
    CASE WHEN is_alert THEN 'ALERT! Carbon intensity above normal values!'
        ELSE 'Carbon intensity between normal values'
    END || strftime(from_date, ' (%Y-%m-%dT%H:%MZ)') AS subject,
    'Maximum intensity: ' || intensity_max || chr(10)
        || 'Index: ' || coalesce(intensity_index, 'None') AS body
FROM stored_blocks
WHERE intensity_max IS NOT NULL
