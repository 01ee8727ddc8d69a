WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY series_id ORDER BY ts) + INTERVAL 2 HOUR AS opens
    FROM (SELECT DISTINCT * FROM grid_readings WHERE ts IS NOT NULL AND intensity > 220)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series_id ORDER BY ts) AS incident
    FROM marked
)
SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS breaches,
    max(intensity) AS peak
FROM numbered
GROUP BY series_id, incident
