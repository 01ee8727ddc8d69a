WITH hourly AS (
    SELECT series_id, ts::DATE AS block_day, date_trunc('hour', ts) AS window_start,
        floor(avg(intensity) + 0.5) AS hour_value
    FROM ${current_readings}
    GROUP BY ALL
), candidates AS (
    SELECT series_id, block_day, window_start, avg(hour_value) OVER ahead AS window_mean,
        avg(hour_value) OVER (PARTITION BY series_id, block_day) AS day_mean
    FROM hourly
    WINDOW ahead AS (
        PARTITION BY series_id, block_day ORDER BY window_start
        RANGE BETWEEN CURRENT ROW AND INTERVAL 3 HOUR FOLLOWING
    )
    QUALIFY count(*) OVER ahead = 4
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY series_id, block_day ORDER BY window_mean, window_start) = 1
