"""Export, read and compare CSV snapshots."""
