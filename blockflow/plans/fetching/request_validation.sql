SELECT range_id, date_diff('second', start_utc, end_utc) AS span_seconds,
    CASE
        WHEN span_seconds IS NULL THEN 'bad_time'
        WHEN block_hours IS NULL OR block_hours NOT BETWEEN 1 AND 24 THEN 'bad_block'
        WHEN span_seconds < 0 THEN 'reversed'
        WHEN span_seconds > 30 * 86400 THEN 'too_long'
        ELSE 'ok'
    END AS verdict
FROM ${bounded_requests}
