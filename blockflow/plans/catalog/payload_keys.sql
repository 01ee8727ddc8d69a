WITH bodies AS (
    SELECT 'stats_responses' AS source, fetched_at, body FROM stats_responses
    UNION ALL
    SELECT 'catalog_responses', fetched_at, body FROM catalog_responses
), found AS (
    SELECT source, fetched_at,
        unnest(list_distinct(json_keys(CASE WHEN json_valid(body) THEN body END))) AS key_name
    FROM bodies
)
SELECT source, key_name, count(*) AS responses, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM found
GROUP BY ALL
