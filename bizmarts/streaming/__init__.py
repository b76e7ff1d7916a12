"""Structured Streaming jobs that keep order, task and expense figures current.

Every query reads a raw table as a file stream, keeps its progress log in the
shared checkpoint directory, and writes through ``foreachBatch`` sinks whose
effect is idempotent (merges that keep the newest or largest row per key, or
anti-joins against what is already written), so a micro-batch replayed after a
restart neither loses nor double-counts rows.
"""
