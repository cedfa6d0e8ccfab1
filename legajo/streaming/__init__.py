"""Structured Streaming versions of the incremental jobs.

Each job reads a landed table as an append-only file stream, runs with an
``availableNow`` trigger (process what has landed, then stop) and keeps its
progress in a checkpoint folder on shared storage, so a restarted run resumes
after the last committed micro-batch.  Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writers that are idempotent per micro-batch id.
"""
