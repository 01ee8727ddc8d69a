WITH daily AS ${day_values}, usual AS (
    SELECT series_id, floor(avg(day_value) + 0.5) AS mean
    FROM daily
    WHERE block_day < DATE '2024-01-01'
    GROUP BY ALL
), tested AS (
    SELECT d.series_id, count(*)::INT AS test_days,
        avg(abs(d.day_value::INT - a.day_value)) AS mae_a,
        avg(abs(d.day_value::INT - b.day_value)) AS mae_b,
        avg(abs(d.day_value - mean::INT)) AS mae_c
    FROM daily d
    JOIN daily a ON a.series_id = d.series_id AND a.block_day = d.block_day - 2
    JOIN daily b ON b.series_id = d.series_id AND b.block_day = d.block_day - 7
    JOIN usual u ON u.series_id = d.series_id
    WHERE d.block_day >= DATE '2024-01-01'
    GROUP BY ALL
)
SELECT *,
    CASE least(mae_a, mae_b, mae_c) WHEN mae_a THEN 'A' WHEN mae_b THEN 'B' ELSE 'C' END AS best
FROM tested
