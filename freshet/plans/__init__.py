"""Job entry points. Each takes a Spark session and an archive, and returns a DataFrame.

``source`` is the archive directory, or a ``Study`` of it to share intermediate results across jobs.
Jobs that write output take ``out``, the output directory, and return what they wrote. If ``out`` is
omitted, they use a new directory under ``spark.checkpoint.dir``.
"""
