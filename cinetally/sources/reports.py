"""Writers for ordered text reports and staged tables, and the key-tab-value reader.

Reports are plain text, one line per row. Writers refuse an existing output folder
(Spark's default save mode), so a rerun never mixes two results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(rows: DataFrame, line: Column, order: list, path: str,
                 single_file: bool = False) -> None:
    """Write one text line per row in total ``order``.

    The sort is a parallel range sort, so part files are ordered by name. With
    ``single_file`` the sorted partitions are concatenated into one file by one task.
    """
    ordered = rows.orderBy(*order).select(line.alias("value"))
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("errorifexists").text(path)


def key_value_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``; a null side leaves the other alone, without a tab."""
    return F.concat_ws("\t", key, value)


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result as Parquet and read it back (cuts the lineage)."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    rows.write.mode(mode).parquet(path)


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back: key before the first tab, value after it.

    A line without a tab is all key with a null value; later tabs stay in the value.
    """
    text = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return text.select(
        F.get(parts, 0).alias("key"),
        F.get(parts, 1).alias("value"),
    )
