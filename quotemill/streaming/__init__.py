"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive days late and must never be dropped, so there is no watermark and a state store
could never evict anything. These jobs keep their state in time-partitioned Parquet tables
instead: each micro-batch reads and rewrites only the affected partitions, with exactly-once
semantics. Results are independent of arrival order, batch boundaries and restarts.
"""
