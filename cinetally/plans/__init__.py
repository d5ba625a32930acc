"""End-to-end jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that write reports or
tables put them below the shared folder of the session (``spark.checkpoint.dir``)
unless an output path is given.
"""
