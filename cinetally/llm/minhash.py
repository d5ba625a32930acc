"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A text is a weighted set of shingles (runs of five words; all words, if there are fewer). For
each shingle, arrivals of a Poisson process with its weight as rate fall on the registers of
the text's signature, and every register keeps its earliest arrival. A shingle stops as soon
as its next arrival comes too late for all registers. Two texts agree in a register with the
probability Jaccard similarity of their weighted sets.

Texts that agree in all registers of a band become candidates. Every round draws one centre
for each band's bucket that still holds several classes, mostly among the texts that share most with others, as
edited copies are often closer to their original than to each other. A text is compared with the few centres that it
shares most bands with, if they aren't in its class yet, so a tight group joins after one comparison a text.
Once rounds find little, a join on rare shingles meets all alike texts that still share a bucket
but no class. Candidates are verified by the exact share of common shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.components import components
from cinetally.llm.fingerprints import WORDS, shingles
from cinetally.llm.shared import WordCodes, stored, text_slices

BANDS = 25
ROWS = 5
REGISTERS = BANDS * ROWS
#: How strongly the draws of the rounds favour texts with many candidates; used in turn.
FAVOURS = (16, 0, 32, 4)
#: Rounds end when one joins fewer than one in so many candidates; the join on rare shingles finds the rest.
FEW = 1_000
#: Texts with the same shingle that one block compares with all others that have it.
TOGETHER = 2_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_code(word: str) -> int:
    data = word.encode()
    return crc32(data) << 31 | crc32(data, 1) >> 1


def weighted_shingles(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of each distinct shingle. The weight is 1 + ln(times it occurs)."""
    codes = mixed(codes.astype(np.uint64))
    starts = np.cumsum(counts) - counts
    n = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), n)
    first = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(len(text))
    ends = (starts + counts)[text]
    total = np.zeros(len(text), np.uint64)
    for step in range(WORDS):
        inside = first + step < ends
        total[inside] += codes[first[inside] + step] * MULTIPLIERS[step]
    total = mixed(total)
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (total[1:] != total[:-1])])[: len(text)])
    times = np.diff(np.append(new, len(text)))
    return text[new], total[new], 1 + np.log(times)


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """For each text the shingle whose arrival came first in each register; 0 without shingles."""
    earliest = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    latest = np.full(texts, np.inf)
    time = np.zeros(len(text))
    arrival = 0
    while len(text):
        arrival += 1
        random = mixed(shingle + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log((random >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        register = text * REGISTERS + (mixed(random) % np.uint64(REGISTERS)).astype(np.int64)
        early = np.flatnonzero(time < earliest[register])
        np.minimum.at(earliest, register[early], time[early])
        won = early[time[early] == earliest[register[early]]]
        winner[register[won]] = shingle[won]
        touched = np.unique(text[won])
        latest[touched] = earliest.reshape(texts, REGISTERS)[touched].max(axis=1)
        on = time < latest[text]
        text, shingle, weight, time = text[on], shingle[on], weight[on], time[on]
    return winner.reshape(texts, REGISTERS)


def band_hashes(registers: np.ndarray) -> np.ndarray:
    parts = registers.reshape(len(registers), BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64) * MULTIPLIERS[1] + np.zeros((len(registers), 1), np.uint64)
    for row in range(ROWS):
        total = mixed(total ^ parts[:, :, row])
    return total.astype(np.int64)


def with_bands(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (a hash of the whole text) and the hashes of its bands, null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordCodes(word_code)
        for batch in batches:
            found = []
            for texts in text_slices(batch["text"].to_pylist()):
                codes, counts = seen.of(texts)
                bands = band_hashes(signatures(*weighted_shingles(codes, counts), len(texts)))
                found += [own if n else None for own, n in zip(bands, counts.tolist(), strict=True)]
            bands = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], bands], ["doc_id", "text_key", "bands"])

    return keyed(docs).mapInArrow(sign, "doc_id long, text_key binary, bands array<long>")


def keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of each row of the documents: doc_id, text_key, class_id, kept.

    Texts are linked if at least the share `least` of their distinct shingles is common to
    both. Linked texts, and texts linked through others, form a class, named by its smallest
    doc_id. `kept` marks the rows whose doc_id is the class's and whose text is its first.
    Null texts count as empty; empty texts are one class. Null ids only name a class that has no other.
    """
    signed = stored(with_bands(docs))
    texts = signed.groupBy("text_key").agg(F.first("bands").alias("bands"), F.min("doc_id").alias("doc_id"))
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()))
    bands = texts.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    candidates = F.log(F.sum("n").over(Window.partitionBy("node")))
    buckets = stored(bands.join(shared, "band").select("node", "band", candidates.alias("candidates")))
    wanted = texts.join(buckets.select("node").distinct(), "node")
    wanted = wanted.select("node", "text_key", F.col("doc_id").alias("first_id"))
    rows = keyed(docs).join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    short = F.transform(shingles(F.col("text")), lambda h: F.shiftright(h, 32).cast("int"))
    sets = rows.select("node", F.array_distinct(short).alias("own")).dropDuplicates(["node"])
    classes = linked(buckets, stored(sets), least)
    named = texts.select("text_key", "node", "doc_id").join(classes, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.min_by("text_key", F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first_key"),
    )
    named = named.join(first, "component").select("text_key", "class_id", "first_key")
    kept = (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return signed.select("doc_id", "text_key").join(named, "text_key").withColumn("kept", kept).drop("first_key")


def without_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents with one row left of each class of near copies, all columns kept."""
    kept = near_duplicates(docs, least).where("kept").select("doc_id", "text_key").distinct()
    kept = kept.toDF("_kept_id", "_kept_key")
    own_key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_own_key") == F.col("_kept_key"))
    left = docs.withColumn("_own_key", own_key).join(kept, same).dropDuplicates(["_kept_id", "_kept_key"])
    return left.select(*docs.columns)


def linked(buckets: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Components (node, component) of the nodes that share buckets and are alike enough.

    Every round draws another centre for each bucket and compares each text with the few of them
    that it shares most buckets with. Only centres of other classes count, so work
    shrinks as classes grow. A link found joins the classes of its two texts, so each round
    handles its own links only. When a round has brought few new links, all pairs left
    that can be alike are compared.
    """
    known = buckets.withColumn("component", F.col("node"))
    few = sets.count() / FEW
    turn = 0
    found = few + 1
    while found > few:
        turn += 1
        drawn = F.min(F.struct(draw(turn, FAVOURS[turn % len(FAVOURS) - 1]), "node", "component")).alias("drawn")
        split = known.groupBy("band").agg(drawn, F.min("component").alias("lowest"), F.max("component").alias("highest"))
        split = split.where("lowest <> highest").select(F.col("band").alias("_band"), F.col("drawn.node").alias("centre"), F.col("drawn.component").alias("other"))
        met = known.join(split, (F.col("band") == F.col("_band")) & (F.col("component") != F.col("other")))
        pairs = stored(nearest(met.select("node", "component", "centre", "other"), turn))
        new = stored(alike(pairs, sets, least))
        found = new.count()
        if found:
            known = stored(joined(known, new))
    split = known.groupBy("band").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
    apart = known.join(split.where("lowest <> highest"), "band").select("node", "component").distinct()
    pairs = stored(rare_pairs(apart.join(sets, "node"), least))
    return joined(known, stored(alike(pairs, sets, least))).select("node", "component").distinct()


def joined(known: DataFrame, new: DataFrame) -> DataFrame:
    """The nodes with their classes after the links (a, b) between classes have joined some."""
    known = known.join(components(new).toDF("component", "joined"), "component", "left")
    return known.select("node", "band", "candidates", F.coalesce("joined", "component").alias("component"))


def rare_pairs(texts: DataFrame, least: float) -> DataFrame:
    """All pairs of texts (node, component, own) of different classes that can be alike enough: one, other, a and b.

    If the shingles of all texts are put in one order, two texts that share `least` of them also share one
    among the first 1 - `least` of each and one more. The rarest come first, so few texts
    meet. Where a shared shingle stands also limits how many can follow that are shared.
    """
    words = texts.select("node", "component", F.explode("own").alias("shingle"))
    counts = words.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("component") != F.max("component")).alias("open"))
    ranked = F.sort_array(F.collect_list(F.struct("n", "shingle", "open")))
    rows = words.join(counts, "shingle").groupBy("node", "component").agg(ranked.alias("own")).withColumn("size", F.size("own"))
    first = F.expr(f"slice(own, 1, int(size - ceil({least!r}D * size - 1e-9) + 1))")
    rows = rows.select("node", "component", "size", F.posexplode(first).alias("place", "it")).where("it.open")
    rows = stored(rows.select("node", "component", "it.shingle", (F.col("it.n") / TOGETHER).cast("int").alias("blocks"), "size", (F.col("size") - F.col("place")).alias("rest")))
    left = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks") + 1).cast("int")).drop("blocks")
    right = rows.withColumn("block", F.explode(F.sequence(F.lit(0), "blocks"))).drop("blocks")
    right = right.select("shingle", "block", *[F.col(name).alias(f"its_{name}") for name in ("node", "component", "size", "rest")])
    enough = F.least("rest", "its_rest") * (1 + least) + 1e-9 >= least * (F.col("size") + F.col("its_size"))
    same = (left["shingle"] == right["shingle"]) & (left["block"] == right["block"])
    pairs = left.join(right, same & (F.col("component") < F.col("its_component")) & enough)
    return pairs.select(F.col("node").alias("one"), F.col("its_node").alias("other"), F.col("component").alias("a"), F.col("its_component").alias("b")).distinct()


def draw(seed: int, favour: int) -> Column:
    """A node's random number in a draw that the least one wins, with chances as candidates ** favour."""
    chance = (F.shiftrightunsigned(F.xxhash64("node", F.lit(seed)), 11) + 0.5) / 2.0**53
    return F.log(-F.log(chance)) - favour * F.col("candidates")


def nearest(met: DataFrame, most: int) -> DataFrame:
    """For each node the `most` centres that it shares most bands with: one, other and the classes of both, a and b."""
    counted = met.groupBy("node", "component", "centre", "other").agg(F.count("*").alias("n"))
    # A node meets a few centres in each of its bands, so its list is short.
    best = F.slice(F.sort_array(F.collect_list(F.struct("n", "centre", "other")), asc=False), 1, most)
    chosen = counted.groupBy("node", "component").agg(best.alias("best")).select("node", "component", F.explode("best").alias("to"))
    return chosen.select(F.col("node").alias("one"), F.col("to.centre").alias("other"), F.col("component").alias("a"), F.col("to.other").alias("b"))


def alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The classes (a, b) of the pairs whose sets share at least `least` of their elements."""
    left, right = sets.toDF("one", "own"), sets.toDF("other", "its")
    # common / (own + its - common) >= least, with the costly part only once
    enough = F.size(F.array_intersect("own", "its")) * (1 + least) + 1e-9 >= least * (F.size("own") + F.size("its"))
    return pairs.join(left, "one").join(right, "other").where(enough).select("a", "b").distinct()
