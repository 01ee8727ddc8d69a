-- Every element of every usable statistics response.
SELECT request_id, series_id, job, run_start, fetched_at,
    unnest(range(len(records)))::INT AS pos, unnest(records) AS record
FROM ${classified_responses}
