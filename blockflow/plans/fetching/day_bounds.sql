SELECT range_id, strftime(start_utc, '%Y-%m-%dT00:00Z') AS from_text,
    strftime(end_utc, '%Y-%m-%dT23:59Z') AS to_text
FROM ${bounded_requests}
