WITH winners AS ${jdbc_upsert_sink}
SELECT * FROM stored_blocks ANTI JOIN winners USING (series_id, from_date, to_date)
UNION ALL
SELECT winners.* FROM winners LEFT JOIN stored_blocks USING (series_id, from_date, to_date)
