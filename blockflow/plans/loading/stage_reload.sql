SELECT series_id, from_date, to_date, COLUMNS('intensity_')
FROM staged_blocks
QUALIFY rank() OVER (PARTITION BY series_id ORDER BY loaded_at DESC, load_id DESC) = 1
    AND from_date IS NOT NULL AND to_date IS NOT NULL
