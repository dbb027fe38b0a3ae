"""Incremental jobs that consume the alert feed as a stream of delivery files.

Each job reads the feed with Structured Streaming and processes every
micro-batch in ``foreachBatch``. Per-batch results are stored in partitions
keyed by the micro-batch id, so a micro-batch replayed after a restart
overwrites its own output instead of adding to it, and the final tables do
not depend on how the feed was split into triggers.
"""
