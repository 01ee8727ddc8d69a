WITH daily AS ${day_values}
SELECT series_id, a.block_day, a.day_value,
    any_value(a.day_value::INT - b.day_value) FILTER (b.block_day = a.block_day - 1) AS day_change,
    avg(b.day_value) FILTER (b.block_day > a.block_day - 7) AS mean_7,
    (count(*) FILTER (b.block_day > a.block_day - 7))::INT AS days_7,
    avg(b.day_value) AS mean_30, count(*)::INT AS days_30
FROM daily a JOIN daily b USING (series_id)
WHERE b.block_day BETWEEN a.block_day - 29 AND a.block_day
GROUP BY ALL
