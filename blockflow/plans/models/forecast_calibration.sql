WITH usable AS (
    SELECT *, ts < DATE '2024-01-08' AS trains
    FROM ${current_readings}
    WHERE forecast IS NOT NULL AND intensity BETWEEN 0 AND 1000
), fitted AS (
    SELECT series_id, regr_slope(intensity, forecast) AS slope,
        regr_intercept(intensity, forecast) AS intercept
    FROM usable
    WHERE trains
    GROUP BY series_id
    HAVING count(DISTINCT forecast) > 1
)
SELECT series_id, count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
    slope, intercept, avg(abs(forecast::INT - intensity)) FILTER (NOT trains) AS raw_mae,
    avg(abs(slope * forecast + intercept - intensity)) FILTER (NOT trains) AS calibrated_mae
FROM usable JOIN fitted USING (series_id)
GROUP BY series_id, slope, intercept
