WITH placed AS (
    SELECT *, time_bucket(to_hours(block_hours), ts, TIMESTAMP '1970-01-01') AS from_date
    FROM (SELECT *, unnest([4, 24]) AS block_hours FROM grid_readings)
    WHERE ts IS NOT NULL AND intensity IS NOT NULL
)
SELECT series_id, block_hours, from_date, from_date + to_hours(block_hours) AS to_date,
    count(*) AS readings, max(intensity) AS intensity_max,
    floor(avg(intensity) + 0.5)::SMALLINT AS intensity_average, min(intensity) AS intensity_min
FROM placed
GROUP BY ALL
