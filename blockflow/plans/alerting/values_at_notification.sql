WITH loads AS (
    SELECT *, {
        'high': intensity_max,
        'alert': CASE WHEN intensity_max IS NOT NULL
            THEN intensity_max > 220 OR intensity_index IS NOT DISTINCT FROM 'high' END
    } AS version
    FROM staged_blocks
), messages AS (
    SELECT attempt_id, t.series_id, t.run_date,
        last(version ORDER BY loaded_at, load_id, pos) FILTER (loaded_at <= started_at) AS known,
        last(version ORDER BY loaded_at, load_id, pos) AS settled
    FROM task_runs t
    LEFT JOIN loads l
        ON l.series_id = t.series_id AND from_date = t.run_date AND to_date = t.run_date + 1
    WHERE workflow = 'grid_daily' AND task_key = 'notify' AND status = 'success'
        AND t.series_id IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
)
SELECT attempt_id, series_id, run_date, known.high AS known_max, settled.high AS final_max,
    known.alert AS known_alert, settled.alert AS final_alert,
    coalesce(known.alert <> settled.alert, false) AS flipped
FROM messages
