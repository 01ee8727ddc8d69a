SELECT series_id, ts, reading_id, intensity, forecast, received_at FROM ${current_readings}
