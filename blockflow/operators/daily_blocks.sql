-- The stored blocks from one midnight to the next, with their day and whether they alert.
SELECT *, from_date::DATE AS block_day,
    intensity_max > 220 OR intensity_index IS NOT DISTINCT FROM 'high' AS alerts
FROM stored_blocks
WHERE from_date = from_date::DATE AND to_date = from_date + INTERVAL 1 DAY
