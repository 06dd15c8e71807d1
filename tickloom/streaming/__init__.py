"""Streaming jobs.

Market data corrections arrive days late and no late row may be dropped, so watermarks cannot be used to evict state.
State that grows with the feed is instead persisted in tables that are updated once per micro-batch. Each update is
idempotent, which together with Spark's streaming checkpoint makes it safe to restart at any point.

A job processes the available files and returns its output table. Rerun it with the same ``output_dir`` to resume, or
pass a ``Pace`` with ``poll_seconds`` to keep it running.
"""
