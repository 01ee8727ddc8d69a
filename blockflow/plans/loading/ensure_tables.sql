SELECT * FROM stored_blocks
