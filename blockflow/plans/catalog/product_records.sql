-- The fetched products that have a whole-number id, with the attributes that are not text.
WITH bodies AS (
    SELECT request_id, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS records
    FROM catalog_responses
    WHERE endpoint = 'beers' AND status = 200
), elements AS (
    SELECT request_id, fetched_at, unnest(range(len(records))) AS pos, unnest(records) AS record
    FROM bodies
)
SELECT request_id, fetched_at, pos,
    try_cast(regexp_extract(record -> '$.id', '^-?\d+$') AS BIGINT) AS id,
    record ->> '$.uid' AS uid, record ->> '$.brand' AS brand, record ->> '$.name' AS name,
    record ->> '$.style' AS style, record ->> '$.hop' AS hop, record ->> '$.malts' AS malts,
    record ->> '$.alcohol' AS alcohol, record ->> '$.blg' AS blg,
    list_filter(
        ['uid', 'brand', 'name', 'style', 'hop', 'malts', 'alcohol', 'blg'],
        lambda field: json_type(record, '$.' || field) NOT IN ('VARCHAR', 'NULL')
    ) AS misfits
FROM elements
WHERE id IS NOT NULL
