-- Every record with its typed fields, and the first field that does not fit.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(record ->> '$.from', '\d{4}-\d\d-\d\dT\d\d:\d\dZ')
            THEN try_strptime(record ->> '$.from', '%Y-%m-%dT%H:%MZ') END AS from_date,
        CASE WHEN regexp_full_match(record ->> '$.to', '\d{4}-\d\d-\d\dT\d\d:\d\dZ')
            THEN try_strptime(record ->> '$.to', '%Y-%m-%dT%H:%MZ') END AS to_date,
        try_cast(regexp_extract(record -> '$.intensity.max', '^-?\d+$') AS SMALLINT)
            AS intensity_max,
        try_cast(regexp_extract(record -> '$.intensity.average', '^-?\d+$') AS SMALLINT)
            AS intensity_average,
        try_cast(regexp_extract(record -> '$.intensity.min', '^-?\d+$') AS SMALLINT)
            AS intensity_min,
        CASE WHEN json_type(record, '$.intensity.index') = 'VARCHAR'
                AND length(record ->> '$.intensity.index') <= 50
            THEN record ->> '$.intensity.index' END AS intensity_index
    FROM ${raw_records}
)
SELECT *,
    CASE
        WHEN from_date IS NULL THEN 'from'
        WHEN to_date IS NULL THEN 'to'
        WHEN intensity_max IS NULL AND (record ->> '$.intensity.max') IS NOT NULL THEN 'max'
        WHEN intensity_average IS NULL AND (record ->> '$.intensity.average') IS NOT NULL
            THEN 'average'
        WHEN intensity_min IS NULL AND (record ->> '$.intensity.min') IS NOT NULL THEN 'min'
        WHEN intensity_index IS NULL AND (record ->> '$.intensity.index') IS NOT NULL THEN 'index'
    END AS fault
FROM typed
