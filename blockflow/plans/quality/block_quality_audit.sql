WITH checked AS (
    SELECT series_id,
        NOT list_contains(range(1, 25), epoch(to_date - from_date) / 3600) AS odd_length,
        list_count([intensity_max, intensity_average, intensity_min]) < 3 AS incomplete,
        (intensity_min > intensity_average OR intensity_average > intensity_max
            OR intensity_min > intensity_max) IS TRUE AS disordered,
        (intensity_max < 0 OR intensity_average < 0 OR intensity_min < 0) IS TRUE AS below_zero,
        (intensity_index IN ('very low', 'low', 'moderate', 'high', 'very high')) IS NOT TRUE
            AS mislabelled
    FROM stored_blocks
)
SELECT series_id, count(*) AS blocks, count(*) FILTER (odd_length) AS bad_interval,
    count(*) FILTER (incomplete) AS null_measure, count(*) FILTER (disordered) AS out_of_order,
    count(*) FILTER (below_zero) AS negative, count(*) FILTER (mislabelled) AS unknown_index,
    count(*) FILTER (NOT (odd_length OR incomplete OR disordered OR below_zero OR mislabelled))
        AS clean
FROM checked
GROUP BY series_id
