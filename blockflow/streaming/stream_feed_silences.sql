SELECT series_id, ts AS last_seen, lead(ts) OVER (PARTITION BY series_id ORDER BY ts) AS resumed_at
FROM (
    SELECT DISTINCT series_id, ts FROM grid_readings WHERE ts IS NOT NULL AND intensity IS NOT NULL
)
QUALIFY coalesce(resumed_at, max(ts) OVER ()) > ts + INTERVAL 6 HOUR
