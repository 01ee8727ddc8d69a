WITH standing AS (
    SELECT * FROM (
        SELECT *, 'new' AS side FROM grid_readings
        UNION ALL
        SELECT *, 'old' FROM grid_readings WHERE received_at < DATE '2024-01-08'
    )
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, series_id, ts ORDER BY received_at DESC, reading_id DESC
    ) = 1
), compared AS (
    SELECT series_id, ts::DATE AS block_day,
        count(intensity) FILTER (side = 'old') AS old_readings,
        max(intensity) FILTER (side = 'old') AS old_max,
        floor(avg(intensity) FILTER (side = 'old') + 0.5)::SMALLINT AS old_average,
        min(intensity) FILTER (side = 'old') AS old_min,
        count(intensity) FILTER (side = 'new') AS new_readings,
        max(intensity) FILTER (side = 'new') AS new_max,
        floor(avg(intensity) FILTER (side = 'new') + 0.5)::SMALLINT AS new_average,
        min(intensity) FILTER (side = 'new') AS new_min
    FROM standing
    GROUP BY ALL
)
SELECT series_id, block_day,
    CASE WHEN old_readings = 0 THEN 'added' WHEN new_readings = 0 THEN 'removed' ELSE 'revised' END
        AS action,
    * EXCLUDE (series_id, block_day)
FROM compared
WHERE [old_readings, old_max, old_average, old_min]
    IS DISTINCT FROM [new_readings, new_max, new_average, new_min]
