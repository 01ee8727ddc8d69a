SELECT * FROM ${upsert_sink}
