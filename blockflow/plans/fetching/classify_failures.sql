SELECT request_id, series_id, status, outcome, len(records)::INT AS record_count
FROM ${classified_responses}
