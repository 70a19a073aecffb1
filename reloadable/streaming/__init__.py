"""Streaming loads built on Structured Streaming.

Spark replays a micro-batch if it stopped before committing it, and these sources produce duplicate
and out-of-order rows with unbounded lateness. Jobs therefore avoid watermarks, which would drop
late rows, and executor state stores, which would grow indefinitely without a watermark. Each job
keeps its state in tables and applies every batch with an idempotent write.
"""
