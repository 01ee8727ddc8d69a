WITH states AS (
    SELECT id, name, style, brand, updated_at AS valid_from, 0 AS place FROM beer_dim
    UNION ALL
    SELECT id, name, style, brand, fetched_at,
        row_number() OVER (PARTITION BY id ORDER BY fetched_at, request_id, pos)
    FROM ${product_records}
    WHERE NOT list_has_any(misfits, ['name', 'style', 'brand'])
), openings AS (
    SELECT * FROM states
    QUALIFY [name, style, brand]
        IS DISTINCT FROM lag([name, style, brand]) OVER (PARTITION BY id ORDER BY place)
)
SELECT id, (row_number() OVER history)::INT AS version_no, name, style, brand, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY id ORDER BY place)
