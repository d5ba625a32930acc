"""Durable, restartable file-by-file loads into a table folder.

A load keeps two things under its folder: ``data/batch=<id>/`` with the rows of one
run, and ``log/`` with one ``(batch, path)`` row per file of each finished run. A run
writes its data first and its log entry last; a reader sees only batches named in
the log. A run that stops before its log entry leaves an invisible batch, and the
next run loads those files again under a new batch id, so no row is lost or doubled.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.sources.reports import stage

LOG_SCHEMA = T.StructType([T.StructField("batch", T.StringType()),
                           T.StructField("path", T.StringType())])


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The files of all finished runs; none if the table has no log yet.

    Any other failure to read the log is an error: taking it for an empty log would load
    every file again.
    """
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table_dir, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def pending_files(spark: SparkSession, lines: DataFrame, table_dir: str,
                  max_files: int | None = None) -> DataFrame:
    """Paths of ``lines`` not yet in the log, the first ``max_files`` in path order.

    The result depends only on the inputs and the log, which changes only after a
    run's data is written, so computing it twice within a run gives the same files.
    """
    paths = lines.select("path").distinct().join(loaded_files(spark, table_dir), "path",
                                                 "left_anti")
    if max_files is not None:
        paths = paths.orderBy("path").limit(max_files)
    return paths


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the chosen files."""
    return lines.join(files, "path", "left_semi")


def _log_files(spark: SparkSession, table_dir: str, batch: str, files: DataFrame) -> None:
    # One file, so that a run's entries appear together or not at all.
    entries = files.select(F.lit(batch).alias("batch"), "path").coalesce(1)
    entries.write.mode("append").parquet(os.path.join(table_dir, "log"))


def append_batch(spark: SparkSession, table_dir: str, rows: DataFrame, files: DataFrame,
                 side_outputs: dict | None = None) -> str:
    """Write one run's rows (and side outputs such as rejects), then log its files.

    Side outputs go to ``<name>/batch=<id>/`` and, like the rows, count only once
    the batch is logged (see ``read_loaded``). Returns the batch id.
    """
    batch = new_batch_id()
    for name, extra in (side_outputs or {}).items():
        extra.write.mode("overwrite").parquet(os.path.join(table_dir, name, f"batch={batch}"))
    rows.write.mode("overwrite").parquet(os.path.join(table_dir, "data", f"batch={batch}"))
    _log_files(spark, table_dir, batch, files)
    return batch


def read_loaded(spark: SparkSession, table_dir: str, name: str = "data") -> DataFrame:
    """Rows of all logged batches (or of the side output ``name``)."""
    data = spark.read.parquet(os.path.join(table_dir, name))
    batches = loaded_files(spark, table_dir).select("batch").distinct()
    return data.join(batches, "batch", "left_semi").drop("batch")


def new_batch_id() -> str:
    """Sortable, unique run id: nanosecond clock then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_state(spark: SparkSession, table_dir: str, buckets: list | None = None) -> DataFrame | None:
    """The merged table (or those of its ``buckets``) after the latest logged run, or None before the first."""
    if loaded_files(spark, table_dir).isEmpty():
        return None
    schema = spark.read.parquet(os.path.join(table_dir, "schema")).schema
    newest = _newest_buckets(spark, table_dir)
    # At most one folder for each bucket.
    folders = [os.path.join(table_dir, "state", batch, f"bucket={bucket}") for bucket, batch in newest.items()
               if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _newest_buckets(spark: SparkSession, table_dir: str) -> dict:
    """The latest logged run that wrote each bucket."""
    written = spark.read.schema("batch string, bucket int").parquet(os.path.join(table_dir, "buckets"))
    logged = loaded_files(spark, table_dir).select("batch").distinct()
    newest = written.join(logged, "batch", "left_semi").where("bucket >= 0").groupBy("bucket").agg(F.max("batch"))
    return dict(map(tuple, newest.collect()))


def merge_run(spark: SparkSession, table_dir: str, lines: DataFrame,
              parse: Callable[[DataFrame], DataFrame],
              merge: Callable[[DataFrame | None, DataFrame], DataFrame],
              key: list, max_files: int | None = None, buckets: int = 64) -> bool:
    """Merge the not yet applied files of ``lines`` into a keyed table, as one run.

    ``parse`` returns the rows to merge, or ``(rows, {name: side_output})``; side
    outputs (such as rejected lines) go to ``<name>/batch=<id>/`` and count once the
    run is logged (read them with ``read_loaded``). The table is kept in buckets of its
    ``key`` columns, whose number stays as at the first run. A run reads and rewrites only the buckets that its rows fall in;
    then its files are logged, and the latest logged run that wrote a bucket holds its
    current rows. Returns False when no file was pending.
    """
    files = pending_files(spark, lines, table_dir, max_files)
    if files.limit(1).count() == 0:
        return False
    parsed = parse(lines_of(lines, files))
    side_outputs = {}
    if isinstance(parsed, tuple):
        parsed, side_outputs = parsed
    batch = new_batch_id()
    buckets = _bucket_count(spark, table_dir, buckets)
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    # Staged, so that lines are parsed once for the buckets and the merge.
    incoming = stage(parsed, os.path.join(table_dir, "incoming", batch))
    touched = [row[0] for row in incoming.select(bucket).distinct().collect()]
    merged = merge(current_state(spark, table_dir, touched), incoming)
    merged.limit(0).write.mode("ignore").parquet(os.path.join(table_dir, "schema"))
    # Rebalancing keeps the files of a bucket few without giving a large bucket to one task.
    spread = merged.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
    spread.write.partitionBy("bucket").parquet(os.path.join(table_dir, "state", batch))
    for name, extra in side_outputs.items():
        extra.write.mode("overwrite").parquet(os.path.join(table_dir, name, f"batch={batch}"))
    # The row for bucket -n says that the table has n buckets.
    written = spark.createDataFrame([(batch, b) for b in [-buckets, *touched]], "batch string, bucket int")
    written.coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "buckets"))
    _log_files(spark, table_dir, batch, files)
    return True


def _bucket_count(spark: SparkSession, table_dir: str, otherwise: int) -> int:
    if loaded_files(spark, table_dir).isEmpty():
        return otherwise
    written = spark.read.schema("batch string, bucket int").parquet(os.path.join(table_dir, "buckets"))
    logged = loaded_files(spark, table_dir).select("batch")
    return -written.join(logged, "batch", "left_semi").agg(F.min("bucket")).first()[0]
