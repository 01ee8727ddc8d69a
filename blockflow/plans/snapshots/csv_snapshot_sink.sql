SELECT series_id, row_number() OVER listing - 1 AS row_index,
    concat(
        row_index, strftime(from_date, ',%Y-%m-%dT%H:%MZ'), strftime(to_date, ',%Y-%m-%dT%H:%MZ,'),
        intensity_max, ',', intensity_average, ',', intensity_min, ',',
        CASE WHEN regexp_matches(intensity_index, '[,"\r\n]')
            THEN '"' || replace(intensity_index, '"', '""') || '"' ELSE intensity_index END
    ) AS line
FROM stored_blocks
WINDOW listing AS (
    PARTITION BY series_id
    ORDER BY from_date, to_date, intensity_max NULLS FIRST, intensity_average NULLS FIRST,
        intensity_min NULLS FIRST, intensity_index NULLS FIRST
)
