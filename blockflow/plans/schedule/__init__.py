"""Track scheduled, completed and missing daily runs."""
