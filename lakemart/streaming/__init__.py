"""Structured Streaming jobs that incrementally update stored tables.

Late data must never be dropped, so the jobs use no watermarks, and unbounded state is stored in
partitioned tables rather than executor memory. Each micro-batch is idempotent, and reads and
rewrites only the affected partitions. Combined with Spark's checkpointing, this gives every job
exactly-once semantics across restarts and failures.
"""
