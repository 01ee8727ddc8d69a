"""Streaming jobs whose results are independent of arrival order, batching and restarts.

Readings can arrive weeks late and must not be lost, so no job drops rows behind a watermark. To
avoid unbounded in-memory state, most jobs store state in time-partitioned tables and recompute
only the partitions affected by each micro-batch.
"""
