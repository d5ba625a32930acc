"""Reading the delivered line tables and other Parquet inputs.

Each delivered text file arrives as rows ``(path, line_no, line)``: the file's
relative path, the 1-based line number and the line without its terminator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MOVIE_LINES = "movie_lines"
RATING_LINES = "rating_lines"
TEXT_LINES = "text_lines"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class TextFolder(str):
    """A folder that holds plain text files in place of line tables.

    Every job takes one for its folder: the files below ``<folder>/<name>`` then stand for
    the line table ``name``.
    """


def read_line_table(spark: SparkSession, folder: str, name: str, numbered: bool = True) -> DataFrame:
    """A line table with the explicit ``(path, line_no, line)`` schema.

    In a ``TextFolder``, lines come from text files; without ``numbered`` their numbers may be null,
    which saves counting the lines of each file. The setting ``cinetally.scan.partitions``
    spreads the lines over that many partitions first. It is off by default and helps only
    tables with fewer splits than cores.
    """
    if isinstance(folder, TextFolder):
        lines = read_text_files(spark, os.path.join(folder, name), numbered=numbered)
    else:
        lines = spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, name))
    partitions = int(spark.conf.get("cinetally.scan.partitions", "0"))
    return lines.repartition(partitions) if partitions else lines


def read_text_files(spark: SparkSession, location: str, root: str | None = None,
                    numbered: bool = True, across_files: bool = False) -> DataFrame:
    """Read delivered text files into ``(path, line_no, line)`` rows.

    Lines end at LF, CR or CRLF. Large files are split, so no task reads one whole: a line's
    number is its place in its split plus the lines of the file's earlier splits. With
    ``across_files`` lines are numbered on from file to file in path order. ``path`` is made relative to
    ``root`` (default: ``location``).
    """
    root = (root or location).rstrip("/")
    relative = F.regexp_replace(F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))"),
                                r"^.*?" + _escape(root) + "/", "")
    files = spark.read.option("recursiveFileLookup", "true").text(location)
    if not numbered:
        return files.select(relative.alias("path"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    # Row ids count up within a task, which reads a split's lines one after another.
    lines = files.select(relative.alias("path"), F.col("_metadata.file_block_start").alias("start"),
                         F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    splits = lines.groupBy("path", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("path", "start") if across_files else Window.partitionBy("path").orderBy("start")
    earlier = F.sum("n").over(order) - F.col("n")
    splits = splits.select("path", "start", (earlier - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "start"]).select("path", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
