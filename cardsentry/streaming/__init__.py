"""Structured Streaming jobs: ingestion, keyed detection state, alert storage.

Sinks are append-only folders written from ``foreachBatch``; every row has a
natural key and is a deterministic function of the input, so a micro-batch
replayed after a restart appends identical rows and readers resolve them.
Nothing a job has written is ever deleted or overwritten.
"""
