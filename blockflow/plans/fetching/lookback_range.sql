SELECT series_id, lookback_days,
    TIMESTAMP '2024-02-24 12:00:00' - to_days(lookback_days) AS start_utc,
    TIMESTAMP '2024-02-24 12:00:00' AS end_utc
FROM (SELECT series_id, unnest([1, 30, 180]) AS lookback_days FROM grid_series)
