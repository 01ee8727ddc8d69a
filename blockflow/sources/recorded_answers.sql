-- The newest successful response for each URL.
SELECT url, request_id FROM stats_responses
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) = 1
