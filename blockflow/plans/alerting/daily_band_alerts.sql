WITH daily AS (
    SELECT series_id, ts::DATE AS block_day, max(intensity) AS intensity_max,
        floor(avg(intensity) + 0.5)::SMALLINT AS intensity_average, min(intensity) AS intensity_min
    FROM ${current_readings}
    GROUP BY ALL
), labelled AS (
    SELECT *, (
        SELECT arg_max(label, lo) FROM band_limits
        WHERE yr = year(block_day) AND lo <= intensity_average AND intensity_average < hi
    ) AS intensity_index
    FROM daily
)
SELECT *, intensity_max > 220 OR intensity_index IS NOT DISTINCT FROM 'high' AS is_alert
FROM labelled
