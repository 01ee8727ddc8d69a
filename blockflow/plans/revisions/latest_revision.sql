SELECT series_id, from_date, to_date, COLUMNS('intensity_'), load_id, loaded_at,
    count(*) OVER same_key AS versions
FROM (SELECT DISTINCT * FROM staged_blocks)
WHERE from_date IS NOT NULL AND to_date IS NOT NULL
WINDOW same_key AS (PARTITION BY series_id, from_date, to_date)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, load_id DESC, pos DESC) = 1
