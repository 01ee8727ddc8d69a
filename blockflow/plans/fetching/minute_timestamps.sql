WITH asked AS (
    SELECT request_id, list_transform(string_split(url, '/')[-3:-2], lambda part:
        CASE WHEN regexp_matches(url, '/[^/]+/[^/]+/\d{1,2}$')
                AND regexp_full_match(part, '\d{4}-\d\d-\d\dT\d\d:\d\dZ')
            THEN try_strptime(part, '%Y-%m-%dT%H:%MZ') END
    ) AS minutes
    FROM stats_responses
)
SELECT request_id, minutes[1] AS first_minute, minutes[2] AS last_minute,
    strftime(last_minute + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%MZ') AS next_from
FROM asked
