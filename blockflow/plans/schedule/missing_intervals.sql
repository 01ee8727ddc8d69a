SELECT series_id, run_date::TIMESTAMP AS from_date, (run_date + 1)::TIMESTAMP AS to_date
FROM ${scheduled_days}
EXCEPT
SELECT series_id, from_date, to_date FROM stored_blocks
