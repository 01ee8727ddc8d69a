-- Every statistics response with its outcome, and its records if it is usable.
WITH parsed AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM stats_responses
), unwrapped AS (
    SELECT *,
        CASE WHEN json_type(document, '$.data') = 'ARRAY'
            THEN json_extract(document, '$.data[*]') END AS records
    FROM parsed
)
SELECT *,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'request_error'
        WHEN document IS NULL THEN 'malformed_json'
        WHEN records IS NULL THEN 'no_data'
        WHEN len(records) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome
FROM unwrapped
