"""Build and send requests, and parse the responses."""
