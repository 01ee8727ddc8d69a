SELECT request_id, pos, series_id, from_date, to_date, COLUMNS('intensity_'), fault
FROM ${typed_records}
