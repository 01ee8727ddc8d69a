WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY url ORDER BY fetched_at, request_id))::INT AS tries
    FROM catalog_responses
)
SELECT url, tries, status, body, error, status IS NOT DISTINCT FROM 200 AS ok
FROM numbered
WHERE tries <= 4
WINDOW same_url AS (PARTITION BY url)
QUALIFY tries = coalesce(min(tries) FILTER (status = 200) OVER same_url, max(tries) OVER same_url)
