SELECT series_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS readings,
    avg(forecast::INT - intensity) AS bias, avg(abs(forecast::INT - intensity)) AS mae,
    sqrt(avg(pow(forecast::INT - intensity, 2))) AS rmse,
    count(*) FILTER (forecast > 220 AND intensity > 220) AS hits,
    count(*) FILTER (forecast <= 220 AND intensity > 220) AS misses,
    count(*) FILTER (forecast > 220 AND intensity <= 220) AS false_alarms
FROM ${current_readings}
WHERE forecast IS NOT NULL
GROUP BY ALL
