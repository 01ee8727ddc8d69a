-- For each catalog URL, the recorded try at which fetching it stops.
SELECT * EXCLUDE (tries)
FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, request_id) AS tries
    FROM asked
)
WHERE tries <= 4
WINDOW same_url AS (PARTITION BY url)
QUALIFY tries = coalesce(min(tries) FILTER (status = 200) OVER same_url, max(tries) OVER same_url)
