WITH newest AS (
    SELECT series_id, written_at, file_id FROM snapshot_lines
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY written_at DESC, file_id DESC) = 1
), in_snapshot AS (
    SELECT series_id, times[2] AS from_date, times[3] AS to_date,
        max(numbers[5]) AS snapshot_average
    FROM ${snapshot_fields} JOIN newest USING (series_id, written_at, file_id)
    WHERE times[2] IS NOT NULL AND times[3] IS NOT NULL
    GROUP BY ALL
), in_table AS (
    SELECT series_id, from_date, to_date, max(intensity_average) AS stored_average
    FROM stored_blocks JOIN newest USING (series_id)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN stored_average IS NULL THEN 'only_snapshot'
        WHEN snapshot_average IS NULL THEN 'only_stored' ELSE 'changed' END AS drift
FROM in_snapshot FULL JOIN in_table USING (series_id, from_date, to_date)
WHERE snapshot_average IS DISTINCT FROM stored_average
