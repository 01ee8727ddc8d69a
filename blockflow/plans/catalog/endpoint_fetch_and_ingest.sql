WITH asked AS (
    SELECT * FROM catalog_responses
), documents AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM ${landed_tries}
), arrays AS (
    SELECT *,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
        END AS elements
    FROM documents
), counts AS (
    SELECT request_id, count(*) AS value_count, count(DISTINCT field) AS field_count
    FROM ${record_leaves}
    WHERE kind <> 'null'
    GROUP BY ALL
)
SELECT url, request_id, endpoint, fetched_at,
    CASE WHEN status IS DISTINCT FROM 200 THEN 'request_error'
        WHEN document IS NULL THEN 'malformed_json'
        WHEN elements IS NULL THEN 'no_data' ELSE 'loaded'
    END AS outcome,
    coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']), 0) AS record_count,
    coalesce(value_count, 0) AS value_count, coalesce(field_count, 0) AS field_count
FROM arrays LEFT JOIN counts USING (request_id)
