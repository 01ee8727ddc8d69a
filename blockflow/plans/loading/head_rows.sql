SELECT (row_number() OVER listing - 1)::INT AS row_index, *
FROM stored_blocks
WINDOW listing AS (
    PARTITION BY series_id
    ORDER BY from_date, to_date, intensity_max NULLS FIRST, intensity_average NULLS FIRST,
        intensity_min NULLS FIRST, intensity_index NULLS FIRST
)
QUALIFY row_index < 5
