"""Near-duplicate vectors by comparison within overlapping cells.

The vectors of a label are dealt to cells around pivots drawn from them. A vector also joins
each neighbouring cell that may hold a vector within reach of it, so every link lies
within the home cell of each of its ends. There each vector is compared with all others in
double precision, so no link is missed. Crowded cells are split into blocks, and each block is
compared with each other one by itself, so a task holds few vectors however large a group is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.components import components
from cinetally.llm.shared import stored

CELL = 2_000
MOST_PIVOTS = 20_000
#: About how many vectors of a cell one task compares with as many others.
TOGETHER = 8_000
#: Vectors compared at once with all others of a cell.
BLOCK = 256


def unit(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """The vectors of a column in double precision, scaled to length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = np.asarray(flat.flatten(), np.float64).reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spanning(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The least place that each of `count` places is connected with."""
    label = np.arange(count)
    while True:
        before = label.copy()
        np.minimum.at(label, one, before[other])
        np.minimum.at(label, other, before[one])
        label = label[label]
        if (label == before).all():
            return label


def far_apart(vectors: list, least: float) -> list:
    """The vectors without those that are near copies of an earlier one, so that a tight group has few pivots."""
    scaled = unit(pa.array(vectors), len(vectors))
    kept: list[int] = []
    near = np.zeros(len(vectors), bool)
    for n in range(len(vectors)):
        if not near[n]:
            kept.append(n)
            near |= scaled @ scaled[n] >= least
    return [vectors[n] for n in kept]


def in_blocks(members: DataFrame) -> DataFrame:
    """The members of each cell, dealt to blocks (part, turn) that hold about `TOGETHER` vectors to compare with.

    In a block, the vectors marked `asks` are compared with those marked `there`. Each vector whose home
    the cell is meets each vector of the cell in one block.
    """
    cells = ["label", "size", "cell"]
    sizes = members.groupBy(*cells).agg(
        F.ceil(F.count("*") / TOGETHER).alias("parts"), F.greatest(F.lit(1), F.ceil(F.count_if("home") / TOGETHER)).alias("turns")
    )
    part, turn = F.pmod(F.xxhash64("node"), "parts"), F.pmod(F.xxhash64("node", F.lit(1)), "turns")
    dealt = members.join(F.broadcast(sizes), cells).withColumns({"_part": part, "_turn": turn})
    there = F.transform(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1), lambda n: F.struct(F.col("_part").alias("part"), n.alias("turn")))
    asks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda n: F.struct(n.alias("part"), F.col("_turn").alias("turn")))
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("home"), F.array_union(there, asks)).otherwise(there)))
    return dealt.select(
        *cells, "block.part", "block.turn", "node", "copies", "vector",
        (F.col("home") & (F.col("block.turn") == F.col("_turn"))).alias("asks"),
        (F.col("block.part") == F.col("_part")).alias("there"),
    )


def with_cells(nodes: DataFrame, least: float) -> DataFrame:
    """The nodes with each cell they belong to; `home` marks the one whose pivot is nearest."""
    count = nodes.count()
    share = max(CELL, count // MOST_PIVOTS)
    drawn = nodes.where(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(share)) == 0).select("label", "size", "vector").toArrow()
    pivots: dict[tuple, list] = {}
    for row in drawn.to_pylist():
        pivots.setdefault((row["label"], row["size"]), []).append(row["vector"])
    pivots = {key: far_apart(own, least) for key, own in pivots.items()}
    shared = nodes.sparkSession.sparkContext.broadcast(pivots)
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def deal(batches):
        centres = {key: unit(pa.array(own), len(own)) for key, own in shared.value.items()}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist(), strict=True))
            for key in dict.fromkeys(keys):
                rows = np.array([n for n, own in enumerate(keys) if own == key])
                part = table.take(rows)
                near = unit(part["vector"], len(rows)) @ centres[key].T if key in centres else np.zeros((len(rows), 1))
                home = near.argmax(axis=1)
                best = near[np.arange(len(rows)), home]
                apart = np.sqrt(np.maximum(2 - 2 * centres[key] @ centres[key].T, 0)) if key in centres else np.zeros((1, 1))
                row, cell = np.nonzero(best[:, None] - near <= reach * apart[home])
                found = part.take(row).append_column("cell", pa.array(cell, pa.int64()))
                yield from found.append_column("home", pa.array(cell == home[row])).to_batches()

    return nodes.mapInArrow(deal, "node long, copies long, label long, size long, vector array<double>, cell long, home boolean")


def vector_links(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between the vectors of equal labels: vec_id, n_links, component_id, kept.

    `vectors` has vec_id, embedding and label. A vector that is null, empty or zero or has a null, NaN or
    infinite component, or whose label is null, links with nothing, and vectors of different
    length don't link with each other. Repeated rows are vectors of their own.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(whole & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.when(sound, F.col("embedding").cast("array<double>")).alias("vector"))
    equal = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.count("*").alias("copies"))
    nodes = equal.select(F.monotonically_increasing_id().alias("node"), "copies", "label", F.size("vector").cast("long").alias("size"), "vector")
    nodes = stored(nodes)
    members = stored(with_cells(nodes, least))

    def find(block: pa.Table) -> pa.Table:
        own, ids, copies = unit(block["vector"], len(block)), np.asarray(block["node"]), np.asarray(block["copies"])
        asks, there = np.flatnonzero(np.asarray(block["asks"])), np.flatnonzero(np.asarray(block["there"]))
        others = own[there]
        links = np.zeros(len(ids), np.int64)
        label = np.arange(len(ids))
        for start in range(0, len(asks), BLOCK):
            asked = asks[start : start + BLOCK]
            near = (own[asked] @ others.T >= least) & (asked[:, None] != there)
            links[asked] = near @ copies[there]
            one, other = np.nonzero(near)
            if len(one):
                label = np.minimum(label, spanning(len(ids), np.append(asked[one], np.arange(len(ids))), np.append(there[other], label)))
        return pa.table({"node": ids, "links": links, "root": ids[label]})

    blocks = in_blocks(members).groupBy("label", "size", "cell", "part", "turn")
    found = stored(blocks.applyInArrow(find, "node long, links long, root long"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(counted, "node").join(groups, "node", "left")
    named = named.select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    linked = stored(rows.join(named, ["label", "vector"], "left").select("vec_id", "n_links", "component"))
    first = linked.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("first"))
    return linked.join(first, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first", "vec_id").alias("component_id"),
        F.coalesce("first", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
