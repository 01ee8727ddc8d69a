WITH RECURSIVE records AS ${raw_records}, nodes AS (
    SELECT request_id, pos, NULL::VARCHAR AS field, 0 AS depth, record AS node FROM records
    UNION ALL
    SELECT request_id, pos, concat_ws('.', field, unnest(json_keys(node))), depth + 1,
        unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
), leaves AS (
    SELECT request_id, pos, field, node ->> '$' AS text
    FROM nodes
    WHERE field IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, pos, field ORDER BY depth) = 1
)
SELECT request_id, pos, series_id,
    max(text) FILTER (field = 'from') AS from_date, max(text) FILTER (field = 'to') AS to_date,
    max(text) FILTER (field = 'intensity.max') AS intensity_max,
    max(text) FILTER (field = 'intensity.average') AS intensity_average,
    max(text) FILTER (field = 'intensity.min') AS intensity_min,
    max(text) FILTER (field = 'intensity.index') AS intensity_index,
    map_from_entries(coalesce(list((field, text)) FILTER (
        NOT regexp_full_match(field, 'from|to|intensity\.(max|average|min|index)')
    ), [])) AS other_fields
FROM records LEFT JOIN leaves USING (request_id, pos)
GROUP BY ALL
