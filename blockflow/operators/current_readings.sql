-- The readings that stand after redeliveries, corrections and withdrawals.
SELECT * FROM grid_readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, ts ORDER BY received_at DESC, reading_id DESC
) = 1 AND intensity IS NOT NULL
