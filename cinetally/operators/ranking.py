"""Rankings that stay distributed.

``row_numbers`` numbers rows in a total order without a window over the whole table:
rows are range-partitioned on the order, numbered inside each range, and shifted by
the sizes of the ranges before them. Only the per-range sizes (one row per
partition) pass through a single task. ``top_per_group`` keeps the first k rows of
each group with a ranking window that Spark limits per partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.session import checkpointed


def _as_columns(order: list) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def row_numbers(rows: DataFrame, order: list, name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (no ties).

    The range-partitioned rows are checkpointed so the range bounds, the range sizes
    and the positions all come from one materialized copy, also when tasks rerun.
    """
    spark = rows.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order_cols = _as_columns(order)
    ranged = checkpointed(rows.repartitionByRange(n, *order_cols)
                          .withColumn("__part", F.spark_partition_id()))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0))
                           .alias("__offset"))
    local = Window.partitionBy("__part").orderBy(*order_cols)
    numbered = ranged.withColumn("__local", F.row_number().over(local))
    # One offset per range partition: its size is bounded by ``n``.
    out = numbered.join(F.broadcast(offsets), "__part")
    return out.select(*rows.columns, (F.col("__offset") + F.col("__local")).alias(name))


def ranks_within(rows: DataFrame, group: str, value: str, name: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + rows of the same group with a strictly smaller ``value``,
    and ``group_size``, without holding a whole group in one task.

    Rows are range-partitioned on (group, value), so equal keys share a partition; a
    row's rank is its rank inside its partition plus the group's rows in earlier
    partitions. Only (partition, group) counts pass through one task.
    """
    spark = rows.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = checkpointed(rows.repartitionByRange(n, group, value)
                          .withColumn("__part", F.spark_partition_id()))
    sizes = ranged.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "__part",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
                           F.sum("__n").over(Window.partitionBy(group)).alias("group_size"))
    local = Window.partitionBy("__part", group).orderBy(value)
    ranked = ranged.withColumn("__local", F.rank().over(local))
    out = ranked.join(F.broadcast(offsets), [group, "__part"])
    return out.select(*rows.columns, (F.col("__offset") + F.col("__local")).alias(name),
                      "group_size")


def sums_before(rows: DataFrame, group: str, order: str, value: str, n_name: str,
                sum_name: str, partitions: int | None = None) -> DataFrame:
    """Add the number and the sum of ``value`` over the group's rows with a strictly smaller ``order``.

    ``order`` is a whole number; equal ones don't count for each other. Rows are
    range-partitioned on (group, order), so a hot group is cut into stretches: sums run
    inside each stretch, and the totals of the group's earlier stretches are added. The
    sum is null if no row comes before.
    """
    spark = rows.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = checkpointed(rows.repartitionByRange(n, group, order)
                          .withColumn("__part", F.spark_partition_id()))
    stretches = ranged.groupBy(group, "__part").agg(F.count(value).alias("__n"),
                                                    F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = stretches.select(group, "__part", F.sum("__n").over(earlier).alias("__n0"),
                               F.sum("__sum").over(earlier).alias("__sum0"))
    before = Window.partitionBy(group, "__part").orderBy(order).rangeBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumns({"__n1": F.count(value).over(before),
                                "__sum1": F.sum(value).over(before)})
    zero = F.lit(0)
    count = F.coalesce("__n0", zero) + F.coalesce("__n1", zero)
    total = F.coalesce("__sum0", zero) + F.coalesce("__sum1", zero)
    return local.join(carried, [group, "__part"]).select(
        *rows.columns, count.alias(n_name), F.when(count > 0, total).alias(sum_name))


def max_before(rows: DataFrame, order: str, value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name`` = greatest ``value`` over rows whose ``order`` key sorts earlier.

    ``order`` must be unique. Rows are range-partitioned on it; a window inside each
    partition gives the running maximum before each row, and the maxima of earlier
    partitions (one row per partition) supply the rest. Null before the first row.
    """
    spark = rows.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = checkpointed(rows.repartitionByRange(n, order)
                          .withColumn("__part", F.spark_partition_id()))
    inside = Window.partitionBy("__part").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max(value).over(inside))
    part_max = ranged.groupBy("__part").agg(F.max(value).alias("__pm"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select("__part", F.max("__pm").over(earlier).alias("__prev"))
    out = local.join(F.broadcast(prefix), "__part")
    return out.select(*rows.columns, F.greatest("__local", "__prev").alias(name))


def top_per_group(rows: DataFrame, group: list, order: list, k: int,
                  name: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (row_number, no ties)."""
    w = Window.partitionBy(*group).orderBy(*_as_columns(order))
    return (rows.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= k))


def top_k(rows: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` numbered 1..k (a per-partition top-k, then a merge)."""
    order_cols = _as_columns(order)
    first = rows.orderBy(*order_cols).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def dense_rank_desc(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Dense rank by ``value`` descending: 1 + number of distinct greater values.

    Only the distinct values are ranked; they are far fewer than the rows.
    """
    values = rows.select(value).distinct()
    ranked = row_numbers(values, [F.col(value).desc()], name)
    return rows.join(ranked, value)


def scalar(rows: DataFrame, expr: Column):
    """One aggregate value computed on the cluster and returned to the caller."""
    return rows.agg(expr.alias("v")).first()["v"]
