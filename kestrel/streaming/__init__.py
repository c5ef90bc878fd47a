"""Structured Streaming jobs: windowed counts, filtered archives, deduplication and log consumers.

Append-only outputs go to Spark's file sinks, which commit each micro-batch
exactly once through their metadata log.  Outputs that need update mode or a
side store go through ``foreachBatch`` and append rows tagged with their
``batch_id``; a retried batch appends identical rows again, and readers
collapse them, so no output is ever deleted or overwritten.
"""
