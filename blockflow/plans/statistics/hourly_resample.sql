WITH measured AS (
    SELECT series_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
        avg(intensity) AS intensity
    FROM ${current_readings}
    GROUP BY ALL
), neighbours AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS distance,
        lead(intensity) OVER series - intensity AS rise
    FROM measured
    WINDOW series AS (PARTITION BY series_id ORDER BY hour_start)
)
SELECT * FROM measured
UNION ALL
SELECT series_id, hour_start + to_hours(step), 0, intensity + rise * step / distance
FROM (SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 7)
