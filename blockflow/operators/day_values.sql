-- The greatest average stored for each series and day.
SELECT series_id, block_day, max(intensity_average) AS day_value
FROM ${daily_blocks}
WHERE intensity_average IS NOT NULL
GROUP BY ALL
