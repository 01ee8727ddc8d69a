WITH placed AS (
    SELECT series_id, zone_id, ts, intensity, unnest(range(5)) AS breadth,
        unnest(['series_season_hour', 'series_hour', 'series', 'zone', 'all']) AS basis,
        unnest([
            [series_id, month(ts) % 12 // 3, hour(ts)], [series_id, hour(ts)], [series_id],
            [zone_id], []
        ]) AS context
    FROM ${current_readings} LEFT JOIN grid_series USING (series_id)
), norms AS (
    SELECT basis, context, median(intensity::DOUBLE) AS usual,
        ln(greatest(quantile_cont(intensity::DOUBLE, 0.25), 1)) AS low,
        ln(greatest(quantile_cont(intensity::DOUBLE, 0.75), 1)) AS high
    FROM placed
    WHERE basis <> 'zone' OR zone_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10 OR basis = 'all'
), scored AS (
    SELECT series_id, zone_id, ts, intensity, basis, usual,
        greatest((high - low) / 1.349, 0.05) AS spread,
        (ln(greatest(intensity, 1)) - ln(greatest(usual, 1))) / spread AS score
    FROM placed JOIN norms USING (basis, context)
    QUALIFY breadth = min(breadth) OVER (PARTITION BY series_id, ts)
)
SELECT *, intensity <= 220 AS missed_by_limit,
    CASE WHEN zone_id IS NOT NULL
        THEN count(DISTINCT series_id) OVER (PARTITION BY zone_id, date_trunc('hour', ts))
    END AS unusual_in_zone
FROM scored
WHERE abs(score) > 4
