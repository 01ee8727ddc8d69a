WITH placed AS (
    SELECT range_id, block_hours, intensity, (end_utc::DATE + 1)::TIMESTAMP AS range_end,
        time_bucket(to_hours(block_hours), ts, start_utc::DATE::TIMESTAMP) AS from_date
    FROM ${bounded_requests} JOIN grid_readings USING (series_id)
    WHERE block_hours BETWEEN 1 AND 24 AND end_utc BETWEEN start_utc AND start_utc + INTERVAL 30 DAY
        AND ts::DATE BETWEEN start_utc::DATE AND end_utc::DATE AND intensity IS NOT NULL
)
SELECT range_id, from_date, least(from_date + to_hours(block_hours), range_end) AS to_date,
    count(*) AS readings, max(intensity) AS intensity_max,
    floor(avg(intensity) + 0.5)::SMALLINT AS intensity_average, min(intensity) AS intensity_min
FROM placed
GROUP BY ALL
