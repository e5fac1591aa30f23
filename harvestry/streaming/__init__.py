"""Structured Streaming versions of the ingest and gold jobs.

Every stream writes through ``foreachBatch`` into the same idempotent merges
the batch jobs use, keyed by the micro-batch id, and keeps its progress in a
checkpoint location; a restarted query replays at most its last unfinished
batch, which the merges absorb without loss or repeats.
"""
