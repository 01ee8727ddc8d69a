WITH compared AS (
    SELECT w.* EXCLUDE (load_id, loaded_at, versions), count(s.series_id) AS stored_rows,
        bool_and(
            (w.intensity_max, w.intensity_average, w.intensity_min, w.intensity_index)
            IS NOT DISTINCT FROM
            (s.intensity_max, s.intensity_average, s.intensity_min, s.intensity_index)
        ) AS same
    FROM ${latest_revision} w LEFT JOIN stored_blocks s USING (series_id, from_date, to_date)
    GROUP BY ALL
)
SELECT * EXCLUDE (same),
    CASE WHEN stored_rows = 0 THEN 'inserted' WHEN same THEN 'unchanged' ELSE 'updated' END
        AS action
FROM compared
