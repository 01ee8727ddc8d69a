WITH folded AS (
    SELECT series_id, from_date, to_date, max(intensity_max) AS high,
        max(intensity_average) AS mean, min(intensity_min) AS low
    FROM stored_blocks
    GROUP BY ALL
), rolled AS (
    SELECT series_id, from_date::DATE AS block_day, count(*)::INT AS blocks,
        max(high) AS rolled_max, avg(mean) AS rolled_average, min(low) AS rolled_min
    FROM folded
    WHERE to_date = from_date + INTERVAL 4 HOUR AND epoch_us(from_date) % 14400000000 = 0
    GROUP BY ALL
)
SELECT r.*, high AS daily_max, low AS daily_min,
    CASE WHEN blocks = 6 AND list_count([rolled_max, rolled_min, high, low]) = 4
        THEN rolled_max = high AND rolled_min = low END AS extremes_match
FROM rolled r
LEFT JOIN folded f
    ON f.series_id = r.series_id AND from_date = block_day AND to_date = block_day + 1
