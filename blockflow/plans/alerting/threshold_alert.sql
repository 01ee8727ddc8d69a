SELECT series_id, from_date, to_date, intensity_max, intensity_index,
    CASE
        WHEN intensity_max IS NULL THEN 'undecided'
        WHEN intensity_max > 220 AND intensity_index = 'high' THEN 'max_and_index'
        WHEN intensity_max > 220 THEN 'max'
        WHEN intensity_index = 'high' THEN 'index'
        ELSE 'normal'
    END AS verdict
FROM stored_blocks
