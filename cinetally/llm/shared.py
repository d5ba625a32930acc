"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.session import ensure_checkpoint_dir

#: Characters handled at once inside a task, so that long texts don't add up.
SLICE_CHARS = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new path below the folder that all executors share (`spark.checkpoint.dir`)."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder and read back: cuts lineage, survives lost executors."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` documents (doc_id, text, label) with a known label outside the held-out third.

    Rows are chosen by a hash of their id, so a run can be repeated. A document labelled
    twice counts once, with its smaller label.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def text_slices(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of about `SLICE_CHARS` characters; null becomes empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


class WordCodes(dict):
    """Remembers a number for each distinct word; forgets all when it holds too many."""

    def __init__(self, code: Callable[[str], int], most: int = 300_000) -> None:
        self.code = code
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.code(word)
        return value

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all words of the texts in a row, and each text's word count."""
        words = [text.split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.empty(int(counts.sum()), np.int64)
        at = 0
        for own in words:
            codes[at : at + len(own)] = np.fromiter(map(self.__getitem__, own), np.int64, len(own))
            at += len(own)
        return codes, counts


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given how many values each has."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
