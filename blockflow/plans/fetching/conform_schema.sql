SELECT * EXCLUDE (fault) FROM ${conform_records} WHERE fault IS NULL
