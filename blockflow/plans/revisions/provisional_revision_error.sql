WITH loads AS (
    SELECT DISTINCT * FROM staged_blocks
    WHERE from_date = from_date::DATE AND to_date = from_date + INTERVAL 1 DAY
        AND intensity_average IS NOT NULL
), finals AS (
    SELECT * FROM loads
    WHERE loaded_at >= to_date
    QUALIFY row_number() OVER (
        PARTITION BY series_id, from_date ORDER BY loaded_at DESC, load_id DESC, pos DESC
    ) = 1
)
SELECT series_id, (from_date::DATE - e.loaded_at::DATE)::INT AS lead_days, count(*) AS pairs,
    avg(e.intensity_average::INT - f.intensity_average) AS bias,
    avg(abs(e.intensity_average::INT - f.intensity_average)) AS mae,
    count(*) FILTER (e.intensity_index IS DISTINCT FROM f.intensity_index) AS index_changes
FROM loads e JOIN finals f USING (series_id, from_date)
WHERE e.loaded_at < e.to_date
GROUP BY ALL
