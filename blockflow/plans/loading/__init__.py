"""Jobs that load, update and repair the fact table."""
