WITH alerting AS (
    SELECT series_id, block_day, max(intensity_max) AS day_peak,
        block_day - (row_number() OVER (PARTITION BY series_id ORDER BY block_day))::INT AS episode
    FROM ${daily_blocks}
    WHERE intensity_max IS NOT NULL
    GROUP BY series_id, block_day
    HAVING bool_or(alerts)
)
SELECT series_id, min(block_day) AS first_day, max(block_day) AS last_day,
    count(*)::INT AS alert_days, max(day_peak) AS peak,
    first(block_day ORDER BY day_peak DESC, block_day) AS peak_day
FROM alerting
GROUP BY series_id, episode
