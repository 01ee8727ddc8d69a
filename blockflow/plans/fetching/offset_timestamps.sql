SELECT range_id, start_utc, end_utc FROM ${bounded_requests}
