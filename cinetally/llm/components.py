"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the links (a, b): node, component.

    Each round gives every node the smallest label among its neighbours; from the third round on
    also the label of that label, so that long chains need few rounds. Every round is written to
    the shared folder; nothing is gathered in one place. Labels only fall, so their
    sum tells when they are final.
    """
    pairs = links.select("a", "b")
    loops = pairs.select("a", F.col("a").alias("b")).union(pairs.select("b", F.col("b").alias("a")))
    both = stored(pairs.union(pairs.select("b", "a")).union(loops).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    total = None
    turn = 0
    while total != (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]):
        turn += 1
        labels = both.join(labels.toDF("b", "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component"))
        if turn > 2:
            labels = stored(labels)
            further = labels.toDF("component", "further")
            labels = labels.join(further, "component").select("node", F.col("further").alias("component"))
        labels = stored(labels)
    return labels
