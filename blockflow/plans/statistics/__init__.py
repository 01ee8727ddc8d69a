"""Block statistics, trends and summaries."""
