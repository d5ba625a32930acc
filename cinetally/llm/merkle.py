"""Merkle manifest of a table: one root digest for all rows, and for each row the proof that it belongs.

Each row's digest is a leaf. The leaves of a source, in ascending order of their ids, are hashed in runs of
`SPAN` until one digest is left, the source's subroot; the subroots are hashed to the root in the same way.

A superblock holds the consecutive nodes below one node `height` levels up (4096 nodes for 3 levels). Superblocks are first reduced to
that one node each, again and again until every tree is down to its top. On the way back, nodes and
the siblings that their superblock needs from outside are cogrouped, and one pass over a superblock
finishes the levels inside, joins the proofs and folds them. No task holds more than a superblock.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.shared import stored

SPAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Siblings before and after a node in its run, level by level up to the root, and the digests at the top of its trees.
OUTER = "before array<string>, after array<string>, subroot string, root string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in a row, each as its length in bytes, a colon and its text; `-` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels above a superblock's nodes up to its one top, of a tree with `size` nodes at their level."""
    found = [nodes]
    while size > 1 and len(found) <= height:
        last = found[-1]
        found.append([digest("".join(last[at : at + SPAN])) for at in range(0, len(last), SPAN)])
        size = -(-size // SPAN)
    return found


def siblings(inside: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a node in its run, for each level of its superblock."""
    for level in inside[:-1]:
        start = place - place % SPAN
        yield "".join(level[start:place]), "".join(level[place + 1 : start + SPAN])
        place //= SPAN


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with `place`, their number from 0 in the order within their `tree`, and `size`, the tree's rows.

    Rows are sorted in ranges; only the part of a tree that lies in a range is counted there,
    so a tree may hold any share of the rows.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    # Ids of this kind count up within a partition and hold its number in their upper bits.
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    parts = ranged.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")
    parts = parts.select("tree", "part", before.alias("shift"), F.sum("n").over(whole).alias("size"))
    return ranged.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {SPAN**height}"))


def tops(nodes: DataFrame, height: int) -> list[DataFrame]:
    """For the nodes (tree, place, size, digest) the tops of their superblocks, the tops of those and so on to one for each tree."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        top = levels(rows.sort_values("place")["digest"].tolist(), size, height)[-1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // SPAN**height)], "digest": top})

    found = []
    while not found or not found[-1].where("size > 1").isEmpty():
        below = in_blocks((found or [nodes])[-1].select("tree", "place", "size", "digest"), height)
        schema = "tree string, place long, size long, digest string"
        found.append(stored(below.groupBy("tree", "block").applyInPandas(reduce, schema)))
    return found


def with_outer(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The nodes (tree, place, size, digest) with all siblings up to the root, given those of their superblocks' tops."""

    def extend(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        inside = levels(rows["digest"].tolist(), int(rows["size"].iloc[0]), height)
        own = [list(siblings(inside, place)) for place in range(len(rows))]
        top = above.iloc[0]
        return pd.DataFrame({
            "tree": key[0],
            "place": rows["place"].tolist(),
            "before": [[b for b, _ in pairs] + list(top["before"]) for pairs in own],
            "after": [[a for _, a in pairs] + list(top["after"]) for pairs in own],
            "subroot": top["subroot"],
            "root": top["root"],
        })

    pairs = in_blocks(nodes, height).groupBy("tree", "block").cogroup(outer.withColumnRenamed("place", "block").groupBy("tree", "block"))
    return pairs.applyInPandas(extend, f"tree string, place long, {OUTER}")


def manifest(docs: DataFrame, received: dict[str, Column] | None = None, fields: tuple[str, ...] = FIELDS, height: int = 3) -> DataFrame:
    """Each row's leaf and proof, and whether the row as received still leads to the root.

    The first two `fields` are the row's id and source; all are hashed, other columns are ignored. `received` gives the fields that may
    have changed on their way as expressions over the same row. Returns the id, leaf, subroot and root,
    `proof_sha256` (digest of all siblings from the leaf up), `folded_root` (the root that the
    row as received leads to) and `verified`.

    A null source is a source of its own and comes first. Rows with the same id are all kept, ordered by their digests;
    a null id comes first. An empty table gives no rows.
    """
    name, source = fields[:2]
    arrived = [(received or {}).get(field, F.col(field)) for field in fields]
    leaves = docs.select(
        F.col(name).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        row_digest(*[F.col(field) for field in fields]).alias("digest"),
        row_digest(*arrived).alias("arrived") if received else F.lit(None).cast("string").alias("arrived"),
    )
    # Ids travel as text: pandas would turn whole numbers beside nulls into floating-point ones.
    leaves = stored(placed(leaves, ["id", "digest", "arrived"]).withColumn("id", F.col("id").cast("string")))

    def prove(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        inside = levels(rows["digest"].tolist(), int(rows["size"].iloc[0]), height)
        top = above.iloc[0]
        outer = list(zip(top["before"], top["after"], strict=True))
        outer_text = "".join(b + a for b, a in outer)
        proofs, folded = [], []
        for place, (leaf, now) in enumerate(zip(rows["digest"], rows["arrived"], strict=True)):
            own = list(siblings(inside, place))
            proofs.append(digest("".join(b + a for b, a in own) + outer_text))
            now = now or leaf
            for before, after in own + outer:
                now = digest(before + now + after)
            folded.append(now)
        return pd.DataFrame({
            "id": rows["id"].tolist(), "leaf": rows["digest"].tolist(), "subroot": top["subroot"], "root": top["root"],
            "proof_sha256": proofs, "folded_root": folded, "verified": [found == top["root"] for found in folded],
        })

    sources = tops(leaves, height)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = stored(placed(subroots, ["name"]))
    above = tops(subroots, height)
    none = F.array().cast("array<string>")
    outer = above[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in [*above[-2::-1], subroots]:
        outer = with_outer(nodes.select("tree", "place", "size", "digest"), outer, height)
    named = subroots.select("place", "name", "digest").join(outer.drop("tree", "subroot"), "place")
    outer = named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root")
    for nodes in sources[-2::-1]:
        outer = with_outer(nodes, outer, height)
    pairs = in_blocks(leaves, height).groupBy("tree", "block").cogroup(outer.withColumnRenamed("place", "block").groupBy("tree", "block"))
    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proved = pairs.applyInPandas(prove, schema)
    return proved.withColumn("id", F.col("id").cast(docs.schema[name].dataType)).withColumnRenamed("id", name)
