WITH absent AS (
    SELECT series_id, DATE '2023-08-28' + unnest(range(180))::INT AS block_day FROM grid_series
    EXCEPT
    SELECT series_id, block_day FROM ${day_values}
), gaps AS (
    SELECT *,
        block_day - (row_number() OVER (PARTITION BY series_id ORDER BY block_day))::INT AS gap
    FROM absent
), pieces AS (
    SELECT *,
        (row_number() OVER (PARTITION BY series_id, gap ORDER BY block_day) - 1) // 30 AS piece
    FROM gaps
)
SELECT series_id, min(block_day) AS first_day, max(block_day) AS last_day,
    count(*)::INT AS missing_days,
    base_url || '/stats/' || first_day || 'T00:00Z/' || last_day || 'T23:59Z/24' AS url
FROM pieces JOIN grid_series USING (series_id)
GROUP BY series_id, base_url, gap, piece
