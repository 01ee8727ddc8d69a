WITH zoned AS (SELECT * FROM ${day_values} JOIN grid_series USING (series_id))
SELECT zone_id, a.series_id AS series_a, b.series_id AS series_b, count(*)::INT AS common_days,
    CASE WHEN min(a.day_value) < max(a.day_value) AND min(b.day_value) < max(b.day_value)
        THEN corr(a.day_value, b.day_value) END AS correlation
FROM zoned a JOIN zoned b USING (zone_id, block_day)
WHERE a.series_id < b.series_id
GROUP BY ALL
HAVING count(*) >= 30
