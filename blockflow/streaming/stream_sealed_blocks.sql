WITH placed AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 4 HOUR, ts) AS from_date,
        from_date + INTERVAL 4 HOUR AS to_date, received_at < to_date + INTERVAL 48 HOUR AS on_time
    FROM grid_readings
    WHERE ts IS NOT NULL AND intensity IS NOT NULL
)
SELECT series_id, from_date, to_date, count(*) FILTER (on_time) AS readings,
    count(*) FILTER (NOT on_time) AS late_readings,
    max(intensity) FILTER (on_time) AS intensity_max,
    floor(avg(intensity) FILTER (on_time) + 0.5)::SMALLINT AS intensity_average,
    min(intensity) FILTER (on_time) AS intensity_min
FROM placed
GROUP BY ALL
