WITH covers AS (
    SELECT DISTINCT series_id, try_cast(string_split(url, '/')[-1] AS INT) AS block_hours,
        first_minute AS begins, last_minute + INTERVAL 1 MINUTE AS ends
    FROM stats_responses JOIN ${minute_timestamps} USING (request_id)
    WHERE status = 200 AND first_minute <= last_minute
), holes AS (
    SELECT series_id, block_hours, a.ends AS hole_start, min(b.begins) AS hole_end
    FROM covers a JOIN covers b USING (series_id, block_hours)
    WHERE b.ends > a.ends
    GROUP BY ALL
)
SELECT *, date_diff('minute', hole_start, hole_end) AS hole_minutes
FROM holes
WHERE hole_end > hole_start
