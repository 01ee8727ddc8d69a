SELECT DISTINCT series_id, a.from_date AS first_from, a.to_date AS first_to,
    b.from_date AS second_from, b.to_date AS second_to,
    floor(epoch(a.to_date - b.from_date))::BIGINT AS overlap_seconds
FROM stored_blocks a JOIN stored_blocks b USING (series_id)
WHERE a.from_date < b.from_date AND b.from_date < a.to_date
    AND a.to_date - a.from_date = b.to_date - b.from_date
