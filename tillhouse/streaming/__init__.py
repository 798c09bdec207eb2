"""Structured Streaming loads and running aggregations with exactly-once semantics across restarts.

No stream sets a watermark, because sales and runs must be counted however late they arrive.
"""
