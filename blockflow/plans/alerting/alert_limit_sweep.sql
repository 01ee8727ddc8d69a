WITH rules AS (
    SELECT unnest(range(100, 401, 20))::INT AS max_limit, *
    FROM (
        VALUES ('none', []), ('high', ['high']), ('high_and_above', ['high', 'very high'])
    ) AS level_sets(levels, labels)
), replayed AS (
    SELECT max_limit, levels, series_id, block_day, bool_or(alerts) AS today,
        bool_or(intensity_max > max_limit OR list_contains(labels, intensity_index) IS TRUE)
            AS fires
    FROM rules LEFT JOIN ${daily_blocks} ON intensity_max IS NOT NULL
    GROUP BY ALL
)
SELECT max_limit, levels, count(*) FILTER (fires) AS alert_days,
    count(DISTINCT series_id) FILTER (fires) AS alert_series,
    count(*) FILTER (fires AND NOT today) AS newly_alerting,
    count(*) FILTER (today AND NOT fires) AS no_longer_alerting
FROM replayed
GROUP BY ALL
