"""Named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write (quarantines, Parquet round trips, stream sinks) write below a
fresh folder under the session's ``spark.checkpoint.dir``.
"""
