"""Apply the alert rule and analyze its behavior."""
