SELECT * FROM stored_blocks UNION ALL BY NAME SELECT * FROM staged_blocks
