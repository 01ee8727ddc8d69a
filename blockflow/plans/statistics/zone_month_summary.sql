WITH folded AS (
    SELECT series_id, block_day, date_trunc('month', block_day)::DATE AS month_start,
        max(intensity_max) AS high, max(intensity_average)::DOUBLE AS mean, bool_or(alerts) AS fires
    FROM ${daily_blocks}
    WHERE intensity_max IS NOT NULL AND intensity_average IS NOT NULL
    GROUP BY ALL
)
SELECT ['zone_month', 'zone', 'month', 'total'][grouping(zone_id, month_start) + 1] AS grain,
    zone_id, month_start, count(DISTINCT series_id) AS series, count(*) AS series_days,
    count(*) FILTER (fires) AS alert_days, avg(mean) AS mean_average,
    median(mean) AS median_average, max(high) AS peak
FROM folded LEFT JOIN grid_series USING (series_id)
GROUP BY CUBE (zone_id, month_start)
HAVING count(*) > 0
