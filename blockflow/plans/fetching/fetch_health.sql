WITH asked AS (
    SELECT job, count(*) AS try_count, min(fetched_at) AS began,
        first(status IS NOT DISTINCT FROM 200 ORDER BY fetched_at, request_id) AS at_once,
        min(fetched_at) FILTER (status = 200) AS succeeded
    FROM stats_responses
    GROUP BY series_id, job, run_start, url
)
SELECT job, began::DATE AS fetch_day, count(*) AS requests, sum(try_count)::BIGINT AS tries,
    count(*) FILTER (at_once) AS first_try_ok,
    count(succeeded) FILTER (NOT at_once) AS recovered,
    count(*) FILTER (succeeded IS NULL) AS lost,
    avg(epoch(succeeded - began)) FILTER (NOT at_once) AS mean_recovery_seconds
FROM asked
GROUP BY ALL
