SELECT id, min(fetched_at) AS created_at, max(fetched_at) AS updated_at
FROM ${product_records}
WHERE len(misfits) = 0
GROUP BY id
