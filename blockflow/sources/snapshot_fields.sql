-- The snapshot lines that have seven well-formed fields, with those fields unquoted.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
        )
    ) AS fields
    FROM snapshot_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){7}')
)
SELECT *,
    list_transform(fields, lambda field:
        CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\dT\d\d:\d\dZ')
            THEN try_strptime(field, '%Y-%m-%dT%H:%MZ') END
    ) AS times,
    list_transform(fields, lambda field:
        try_cast(regexp_extract(field, '^(-?\d+)(\.0)?$', 1) AS SMALLINT)
    ) AS numbers
FROM split
