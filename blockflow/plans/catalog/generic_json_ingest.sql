SELECT request_id, pos, field, endpoint, kind,
    CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE kind WHEN 'number' THEN node::DOUBLE WHEN 'list' THEN json_array_length(node) END
        AS number_value
FROM ${record_leaves}
WHERE kind <> 'null'
