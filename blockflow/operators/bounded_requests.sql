-- Every request with its bounds in UTC and the URL for its whole days.
WITH texts AS (
    SELECT range_id, 'start' AS side, start_text AS written FROM range_requests
    UNION ALL
    SELECT range_id, 'end', end_text FROM range_requests
), times AS (
    SELECT range_id, side,
        try_strptime(written[:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(
            CASE WHEN written[20] = 'Z' THEN 0
                ELSE (written[20] || '1')::INT * (written[21:22]::INT * 60 + written[-2:]::INT) END
        ) AS utc
    FROM texts
    WHERE regexp_full_match(
        written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)'
    )
)
SELECT r.*, s.utc AS start_utc, e.utc AS end_utc,
    base_url || '/' || endpoint || strftime(s.utc, '/%Y-%m-%dT00:00Z')
        || strftime(e.utc, '/%Y-%m-%dT23:59Z/') || block_hours AS url
FROM range_requests r
LEFT JOIN times s ON s.range_id = r.range_id AND s.side = 'start'
LEFT JOIN times e ON e.range_id = r.range_id AND e.side = 'end'
