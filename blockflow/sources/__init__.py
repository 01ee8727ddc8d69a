"""Data sources: input tables, HTTP services, recorded responses and CSV snapshots."""
