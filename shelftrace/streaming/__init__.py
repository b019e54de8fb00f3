"""Structured Streaming jobs that update tables incrementally.

Crawls can arrive days late and late data must not be dropped, so these jobs use no watermark. State is stored in
date-partitioned tables, and each micro-batch reads only the data it can affect. Every batch handler is
idempotent, so output is exactly-once even when Spark replays an incomplete batch.
"""
