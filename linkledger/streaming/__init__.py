"""Structured Streaming versions of the incremental jobs.

Every query keeps its progress in a checkpoint folder. Sinks are either
Spark's file sink (exactly-once through its commit log) or a ``foreachBatch``
merge into a versioned table that records the last merged batch id, so a batch
replayed after a restart is recognised and skipped.
"""
