"""Streaming counters, daily aggregates and deduplication over arriving line files.

Every job runs its stream with ``trigger(availableNow=True)``: it processes the files
present when it starts, one micro-batch per ``files_per_batch`` files, then stops.
Running it again later picks up only files that arrived since; results live in an
output folder of per-batch update files, compacted on read to the latest value per
key. Replaying a batch after a failure rewrites that batch's own file, so results
never double.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.calendar import utc_day
from cinetally.operators.words import explode_tokens
from cinetally.session import fresh_dir
from cinetally.sources.ratings import valid_ratings
from cinetally.sources.tables import LINE_SCHEMA


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of ``(path, line_no, line)`` rows from files landing in ``landing``."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def backlog_batch(spark: SparkSession, landing: str, least: int, most_batches: int = 16) -> int:
    """Files per micro-batch with which all files in ``landing`` take at most ``most_batches``.

    Every micro-batch costs some time for its state and logs, and writes the new value of each key
    that it meets. With ``least`` files in each, both would grow with the number of files.
    """
    waiting = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    return max(least, math.ceil(len(waiting.inputFiles()) / most_batches))


def _write_updates(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("__batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}")))
    return write


#: Settings of a new stream's state where the session has none: kept on disk, as it may outgrow an
#: executor's memory, and saved as changes, not as a whole, after each micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run_batches(updates: DataFrame, write, checkpoint: str) -> None:
    """Give ``write`` the updates of every micro-batch that waits, then stop.

    Each micro-batch loads and saves every partition of the state, changed or not. So a new stream
    gets one for each core at most; a restarted one keeps the number that its checkpoint holds.
    """
    spark = updates.sparkSession
    partitions = "spark.sql.shuffle.partitions"
    usual = {name: spark.conf.get(name, None) for name in STATE_SETTINGS} | {partitions: spark.conf.get(partitions)}
    own = {name: value for name, value in STATE_SETTINGS.items() if usual[name] is None}
    own[partitions] = str(min(int(usual[partitions]), max(spark.sparkContext.defaultParallelism, 1)))
    try:
        for name, value in own.items():
            spark.conf.set(name, value)
        # The stream runs with a copy of the settings, taken when it starts.
        query = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(write).trigger(availableNow=True).start())
    finally:
        for name in own:
            if usual[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, usual[name])
    query.awaitTermination()


def _run(updates: DataFrame, out: str, checkpoint: str) -> None:
    _run_batches(updates, _write_updates(out), checkpoint)


def latest_updates(spark: SparkSession, out: str, keys: list) -> DataFrame:
    """Compact per-batch updates: the value from the latest batch per key."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(out)
    values = [c for c in rows.columns if c not in keys and c != "__batch"]
    latest = F.max(F.struct("__batch", *values)).alias("__v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[f"__v.{c}" for c in values])


def _dirs(spark, out_dir, checkpoint_dir, name):
    base = None if (out_dir and checkpoint_dir) else fresh_dir(spark, name)
    return (out_dir or os.path.join(base, "out"), checkpoint_dir or os.path.join(base, "checkpoint"))


def review_counts(spark: SparkSession, landing: str, catalog: DataFrame | None = None,
                  out_dir: str | None = None, checkpoint_dir: str | None = None,
                  files_per_batch: int = 1) -> DataFrame:
    """Running per-movie counts of valid rating rows, with titles from a static catalog."""
    out, ckpt = _dirs(spark, out_dir, checkpoint_dir, "stream_review_counts")
    rows = valid_ratings(line_stream(spark, landing, files_per_batch))
    counts = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("review_count"))
    _run(counts, out, ckpt)
    result = latest_updates(spark, out, ["movie_id"])
    if catalog is None:
        return result
    return result.join(catalog.select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", "review_count")


def word_count(spark: SparkSession, landing: str, out_dir: str | None = None,
               checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Running token counts over arriving text files."""
    out, ckpt = _dirs(spark, out_dir, checkpoint_dir, "stream_word_count")
    words = explode_tokens(line_stream(spark, landing, files_per_batch), "line")
    _run(words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count")), out, ckpt)
    return latest_updates(spark, out, ["word"])


def daily_ratings(spark: SparkSession, landing: str, out_dir: str | None = None,
                  checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Per (event day, movie) rating counts and means; late lines update their day.

    No watermark: a line years late must still reach its day, so the state keeps
    every (day, movie) group, which is bounded by days times movies.
    """
    out, ckpt = _dirs(spark, out_dir, checkpoint_dir, "stream_daily_ratings")
    rows = valid_ratings(line_stream(spark, landing, files_per_batch)).where(
        F.col("rating").isNotNull() & F.col("ts").isNotNull())
    agg = rows.groupBy(utc_day(F.col("ts")).alias("day"), "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
    _run(agg, out, ckpt)
    return latest_updates(spark, out, ["day", "movie_id"]).select(
        "day", "movie_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"))


def approx_daily_raters(spark: SparkSession, landing: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None, files_per_batch: int = 1,
                        rsd: float = 0.02) -> DataFrame:
    """Per event day: exact rows and a HyperLogLog++ estimate of distinct raters."""
    out, ckpt = _dirs(spark, out_dir, checkpoint_dir, "stream_daily_raters")
    rows = valid_ratings(line_stream(spark, landing, files_per_batch)).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    agg = rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))
    _run(agg, out, ckpt)
    return latest_updates(spark, out, ["day"])


EVENT = ["user_id", "movie_id", "rating", "ts"]


def line_dedupe(spark: SparkSession, landing: str, out_dir: str | None = None,
                checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Append each rating event once, at its first (path, line_no) occurrence.

    A stateful aggregation keeps, per event (user, movie, rating, time; nulls equal),
    the smallest (path, line_no) and the greatest path seen so far; the state lives
    in the checkpoint, so restarts continue from it. Files arrive in path order and
    a file never spans batches. Each batch records its greatest path, and an event is new
    exactly when its first occurrence sorts after the greatest path of all earlier batches.
    A batch that is replayed after a failure rewrites its own folders.
    """
    out, ckpt = _dirs(spark, out_dir, checkpoint_dir, "stream_line_dedupe")
    marks = f"{out.rstrip('/')}-greatest-paths"
    rows = valid_ratings(line_stream(spark, landing, files_per_batch))
    state = rows.groupBy(*EVENT).agg(F.min(F.struct("path", "line_no")).alias("first"),
                                     F.max("path").alias("last_path"))

    def mark(greatest: str | None, batch_id: int) -> DataFrame:
        return spark.range(1, numPartitions=1).select(
            F.lit(greatest).cast("string").alias("greatest"), F.lit(batch_id).alias("id"))

    # Something must be there to be read, also before the first batch.
    mark(None, -1).write.mode("ignore").parquet(marks)
    before = None

    def append_new(batch: DataFrame, batch_id: int) -> None:
        nonlocal before
        if before is None:
            earlier = spark.read.schema("greatest string, id int").option("recursiveFileLookup", "true").parquet(marks)
            before = earlier.where(F.col("id") < batch_id).agg(F.max("greatest")).first()[0] or ""
        # Found while the new events are written, so the state is updated once and nothing is kept in memory.
        seen = Observation()
        new = batch.observe(seen, F.max("last_path").alias("greatest")).where(F.col("first.path") > before).select(
            F.col("first.path").alias("path"), F.col("first.line_no").alias("line_no"), *EVENT)
        new.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")
        greatest = seen.get["greatest"]
        mark(greatest, batch_id).write.mode("overwrite").parquet(f"{marks}/batch={batch_id:012d}")
        before = max(before, greatest or "")

    _run_batches(state, append_new, ckpt)
    return spark.read.option("recursiveFileLookup", "true").parquet(out)
