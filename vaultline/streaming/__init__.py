"""Structured Streaming versions of the loads: file ingest, deduplication, hourly counts and vault upserts.

Every stream is restartable: progress lives in a checkpoint folder, and every
sink writes each micro-batch to its own ``batch_id`` partition with overwrite,
so a batch replayed after a failure replaces its earlier, partial output
instead of adding to it.
"""
