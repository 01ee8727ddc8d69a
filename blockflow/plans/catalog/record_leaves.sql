-- The leaves of every catalog record, under their dotted names.
WITH RECURSIVE documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM catalog_responses
    WHERE status = 200
), arrays AS (
    SELECT request_id,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            ELSE json_extract(document, '$.data[*]') END AS records
    FROM documents
), nodes AS (
    SELECT request_id, unnest(range(len(records)))::INT AS pos, NULL::VARCHAR AS field,
        []::BIGINT[] AS place, unnest(records) AS node
    FROM arrays
    UNION ALL
    SELECT request_id, pos, concat_ws('.', field, unnest(json_keys(node))),
        list_append(place, unnest(range(len(json_keys(node))))), unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT request_id, pos, field, endpoint, fetched_at, node,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
        WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS kind
FROM nodes JOIN catalog_responses USING (request_id)
WHERE field IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY request_id, pos, field ORDER BY place DESC) = 1
