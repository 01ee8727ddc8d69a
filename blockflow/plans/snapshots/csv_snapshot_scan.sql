SELECT file_id, fields[1]::BIGINT AS row_index, series_id, times[2] AS from_date,
    times[3] AS to_date, numbers[4] AS intensity_max, numbers[5] AS intensity_average,
    numbers[6] AS intensity_min, fields[7] AS intensity_index
FROM ${snapshot_fields}
WHERE regexp_full_match(fields[1], '\d{1,18}')
    AND times[2] IS NOT NULL AND times[3] IS NOT NULL
    AND list_count(numbers[4:6]) = list_count(fields[4:6])
    AND coalesce(length(fields[7]), 0) <= 50
