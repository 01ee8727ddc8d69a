WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, request_id, pos) AS place
    FROM ${product_records}
    WHERE len(misfits) = 0
), inserted AS (
    SELECT * FROM beer_dim
    UNION ALL
    SELECT id, uid, brand, name, style, hop, malts, alcohol, blg, fetched_at, fetched_at
    FROM records ANTI JOIN beer_dim USING (id)
    WHERE place = 1
), updates AS (
    SELECT * FROM records QUALIFY place = max(place) OVER (PARTITION BY id)
)
SELECT * FROM inserted ANTI JOIN updates USING (id)
UNION ALL
SELECT id, i.uid, u.brand, u.name, u.style, i.hop, i.malts, i.alcohol, i.blg, created_at, fetched_at
FROM inserted i JOIN updates u USING (id)
