WITH openings AS (
    SELECT *, (intensity_max, intensity_average, intensity_min, intensity_index) AS measures
    FROM staged_blocks
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (
        PARTITION BY series_id, from_date, to_date ORDER BY loaded_at, load_id, pos
    )
)
SELECT series_id, from_date, to_date, COLUMNS('intensity_'),
    (row_number() OVER history)::INT AS version_no, loaded_at AS valid_from,
    lead(loaded_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY series_id, from_date, to_date ORDER BY loaded_at, load_id, pos)
