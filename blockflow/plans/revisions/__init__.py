"""Track block revisions across loads."""
