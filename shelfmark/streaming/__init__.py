"""Structured Streaming jobs that keep catalogue tables up to date.

Each `follow_*` function takes a streaming DataFrame and starts a query. By default, the query processes all
available data and stops; pass `every="1 minute"` to keep it running. No query uses a watermark, because late
rows must not be dropped. The `stream_*` jobs replay an input table through one of these queries in micro-batches.
"""
