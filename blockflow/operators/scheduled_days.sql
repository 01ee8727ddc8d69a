-- Each finished day of each series since its start date.
SELECT series_id,
    unnest(generate_series(start_date, DATE '2024-02-23', INTERVAL 1 DAY))::DATE AS run_date
FROM grid_series
