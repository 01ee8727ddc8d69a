SELECT * EXCLUDE (block_hours) FROM ${block_stats} WHERE block_hours = 24
