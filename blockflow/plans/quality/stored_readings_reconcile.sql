WITH computed AS (
    SELECT series_id, ts::DATE AS block_day,
        floor(avg(intensity) + 0.5)::SMALLINT AS computed_average
    FROM ${current_readings}
    GROUP BY ALL
), spans AS (
    SELECT series_id, min(block_day) AS first_day, max(block_day) AS last_day
    FROM computed
    GROUP BY ALL
)
SELECT series_id, block_day, day_value AS stored_average, computed_average,
    CASE
        WHEN day_value IS NULL THEN 'not_stored'
        WHEN computed_average IS NULL THEN 'no_readings'
        WHEN abs(day_value::INT - computed_average) <= 5 THEN 'close'
        ELSE 'differs'
    END AS verdict
FROM computed FULL JOIN ${day_values} USING (series_id, block_day) JOIN spans USING (series_id)
WHERE block_day BETWEEN first_day AND last_day
