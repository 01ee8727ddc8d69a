WITH peaks AS (
    SELECT zone_id, series_id, block_day, max(intensity_max) AS peak
    FROM ${daily_blocks} JOIN grid_series USING (series_id)
    WHERE intensity_max IS NOT NULL AND zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, (row_number() OVER worst_first)::INT AS place, series_id, block_day, peak
FROM peaks
WINDOW worst_first AS (PARTITION BY zone_id ORDER BY peak DESC, block_day, series_id)
QUALIFY place <= 10
