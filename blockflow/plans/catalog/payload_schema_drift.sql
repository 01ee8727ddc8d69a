SELECT endpoint, field, kind, count(*) AS records, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM ${record_leaves}
GROUP BY ALL
