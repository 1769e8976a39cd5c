"""DataFrame-to-DataFrame transformations.

All operators follow one rule to stay safe under data skew. The number of raw rows per dam, gauge or
hour is unbounded, so raw rows are only reduced by operations with map-side partial aggregation.
After that, a series has at most one row per hour, or 8,784 rows per year, regardless of archive
size. Only these bounded series are used in window functions or processed by a single task.
"""
