"""Structured Streaming jobs that incrementally update stored tables.

A reading may be revised years after it was taken, so no watermark could safely evict Spark's
state. The stored tables serve as the state instead. Each micro-batch reads only the data around
the incoming records and appends only the changed rows, exactly once.
"""
