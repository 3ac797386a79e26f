"""Structured Streaming jobs.  Each micro-batch runs the same DataFrame
operators as the batch jobs inside ``foreachBatch``; state lives in tables
partitioned so that a batch rewrites only what it touched, which keeps every
batch idempotent under the at-least-once replay of ``foreachBatch``."""
