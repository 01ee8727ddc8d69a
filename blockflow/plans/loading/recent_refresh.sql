WITH winners AS (
    SELECT s.series_id, from_date, to_date, COLUMNS('intensity_')
    FROM grid_series s
    JOIN ${recorded_answers} answers
        ON url = base_url || '/stats/2024-02-23T00:00Z/2024-02-24T23:59Z/24'
    JOIN ${typed_records} records USING (request_id)
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY s.series_id, from_date, to_date ORDER BY pos DESC) = 1
)
SELECT * FROM stored_blocks ANTI JOIN winners USING (series_id, from_date, to_date)
UNION ALL
SELECT winners.* FROM winners LEFT JOIN stored_blocks USING (series_id, from_date, to_date)
