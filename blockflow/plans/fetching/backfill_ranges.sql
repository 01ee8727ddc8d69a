WITH chunks AS (
    SELECT range_id, start_utc, unnest(range(start_utc, end_utc, INTERVAL 31 DAY)) AS beginning
    FROM ${bounded_requests}
)
SELECT range_id, (date_diff('day', start_utc, beginning) // 31)::INT AS chunk_no,
    strftime(beginning, '%Y-%m-%dT00:00Z') AS from_text,
    strftime(beginning + INTERVAL 30 DAY, '%Y-%m-%dT23:59Z') AS to_text
FROM chunks
