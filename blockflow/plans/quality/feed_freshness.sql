WITH received AS (
    SELECT DISTINCT *, floor(epoch(received_at - ts))::BIGINT AS delay
    FROM grid_readings
    WHERE ts IS NOT NULL AND received_at < DATE '2024-01-15'
)
SELECT series_id, count(ts) AS readings, max(ts) AS newest_ts,
    list(delay ORDER BY delay)[ceil(0.5 * count(ts))::BIGINT] AS delay_p50,
    list(delay ORDER BY delay)[ceil(0.95 * count(ts))::BIGINT] AS delay_p95,
    count(*) FILTER (delay > 86400) AS late_readings,
    coalesce(max(ts) < DATE '2024-01-14', true) AS is_stale
FROM grid_series LEFT JOIN received USING (series_id)
GROUP BY series_id
