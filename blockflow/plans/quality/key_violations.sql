SELECT source, load_id, series_id, from_date,
    CASE WHEN from_date IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
    count(*) AS row_count, count(DISTINCT to_date) AS distinct_ends
FROM (
    SELECT 'stored_blocks' AS source, * FROM stored_blocks
    UNION ALL BY NAME
    SELECT 'staged_blocks' AS source, * FROM staged_blocks
)
GROUP BY source, load_id, series_id, from_date
HAVING from_date IS NULL OR count(*) > 1
