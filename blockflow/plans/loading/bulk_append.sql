SELECT * FROM stored_blocks
UNION ALL
SELECT series_id, from_date, to_date, COLUMNS('intensity_')
FROM staged_blocks
WHERE from_date IS NOT NULL AND to_date IS NOT NULL
