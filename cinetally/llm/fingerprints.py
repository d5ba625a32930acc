"""Bottom-k fingerprints of texts, built from Spark functions only.

A text's shingles are its runs of five words (all its words, if it has fewer), hashed to 64
bits. Its fingerprint is the sorted array of the k smallest distinct hashes. Fingerprints of
parts merge into that of the whole, and two of them estimate how alike their texts are. An
empty text has an empty fingerprint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
K = 128
#: Rows that are put in order together where a document needs the next one.
ROWS_TOGETHER = 1_000
MOST_BOUNDS = 10_000


def shingles(text: Column, words: int = WORDS) -> Column:
    """Hashes of all runs of `words` words, in order and with repeats."""

    def hashed(own: Column) -> Column:
        starts = F.when(F.size(own) > 0, F.sequence(F.lit(0), F.greatest(F.size(own) - words, F.lit(0))))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(*[F.get(own, i + n) for n in range(words)])
        )

    # The split stands in a one-element array, so that it runs once and not for each shingle.
    split = F.array(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""))
    return F.get(F.transform(split, hashed), F.lit(0))


def fingerprint(text: Column, k: int = K) -> Column:
    return F.slice(F.sort_array(F.array_distinct(shingles(text))), 1, k)


def merge(*prints: Column, k: int = K) -> Column:
    """The fingerprint of several parts taken together."""
    return F.slice(F.sort_array(reduce(F.array_union, prints)), 1, k)


def merge_rows(rows: DataFrame, keys: list[str], column: str = "fingerprint", k: int = K) -> DataFrame:
    """One merged fingerprint for each key, however many rows a key has."""
    hashes = rows.select(*keys, F.explode(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    least = hashes.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def distinct_shingles(own: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(own, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(own) < k, F.size(own).cast("double")).otherwise((k - 1) / share)


def resemblance(one: Column, other: Column, k: int = K) -> Column:
    """Estimated share of the shingles of both texts that they have in common, 1 for two empty ones."""
    both = merge(one, other, k=k)
    shared = F.size(F.array_intersect(F.array_intersect(both, one), other))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(part: Column, whole: Column, k: int = K) -> Column:
    """Estimated share of the shingles of `part` that `whole` has too, 1 for an empty part."""
    alike = resemblance(part, whole, k)
    total = distinct_shingles(part, k) + distinct_shingles(whole, k)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), alike / (1 + alike) * total / distinct_shingles(part, k)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `next_<column>` from the next document by doc_id; the first follows the last.

    Null ids come first, and rows with one id follow each other in the order of their texts.
    The documents are cut at ids that occur in the table. The first document of each stretch
    also stands, as a copy, at the end of the stretch before it, so each stretch can be put in
    order by itself.
    """
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.7e308))
    keys = docs.select(key.alias("key"))
    rows = keys.count()
    if not rows:
        return docs.select("*", *[F.col(name).alias(f"next_{name}") for name in columns])
    cuts = min(MOST_BOUNDS, -(-rows // ROWS_TOGETHER))
    found = keys.agg(
        F.min("key"), F.percentile_approx("key", [n / cuts for n in range(cuts)], 20 * cuts + 100)
    ).first()
    bounds = sorted({found[0], *found[1]})
    split = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="_key", outputCol="_stretch")
    before = F.when(F.col("_stretch") == 1, float(len(bounds))).otherwise(F.col("_stretch") - 1)
    places = F.when(F.col("_key").isin(bounds), F.array("_stretch", before)).otherwise(F.array("_stretch"))
    placed = split.transform(docs.withColumn("_key", key)).select("*", F.posexplode(places).alias("_copy", "_place"))
    order = Window.partitionBy("_place").orderBy("_copy", "_key", "doc_id", "text")
    following = placed.select("*", *[F.lead(name).over(order).alias(f"next_{name}") for name in columns])
    return following.where("_copy = 0").select(*docs.columns, *[f"next_{name}" for name in columns])


def as_text(own: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(own, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
