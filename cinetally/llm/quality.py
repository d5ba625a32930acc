"""Text quality: logistic regression over hashed word n-grams.

Each word counts twice, as itself and by its shape ("Hello!!" has the shape "Xx!"), so that
rare words still say something. Features are the runs of one to three words and of one to three shapes,
plus marks for words repeated within three places, hashed into a fixed number of buckets;
a feature's value is its share of the text's words. Weights are learned online with
follow-the-regularised-leader updates, and a score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.shared import WordCodes, labelled_sample, sums, text_slices

BITS = 18
#: Feature values are shares times this, so that frequent features are near 1.
SCALE = 10.0
SEED = np.uint64(0x9E3779B97F4A7C15)

_UPPER = re.compile(r"[^\W\d_a-zà-öø-ÿß]+")
_LOWER = re.compile(r"[^\W\d_A-Z]+")
_DIGITS = re.compile(r"\d+")
_REPEATS = re.compile(r"(.)\1+")


def shape(word: str) -> str:
    """Letter case, digits and punctuation of a word, each run as one character."""
    word = _UPPER.sub("X", word)
    word = _LOWER.sub(lambda m: "X" if m[0] == "X" else "x", word)
    return _REPEATS.sub(r"\1", _DIGITS.sub("9", word))[:12]


def word_code(word: str) -> int:
    """The word's hash in the low 31 bits, its shape's hash above them."""
    return (crc32(shape(word).encode()) & 0x7FFFFFFF) << 31 | crc32(word.lower().encode()) & 0x7FFFFFFF


def _mix(*parts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = (total ^ part) * SEED
        total ^= total >> np.uint64(29)
    return (total >> np.uint64(64 - BITS)).astype(np.int64)


def features(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of feature numbers and whether each holds, one pair for each kind of feature.

    All arrays have one place for each word; a feature that reaches back over the start of
    its text doesn't hold.
    """
    codes = codes.astype(np.uint64)
    word, shaped = codes & np.uint64(0x7FFFFFFF), codes >> np.uint64(31)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)

    def back(values: np.ndarray, n: int) -> np.ndarray:
        return np.concatenate([np.zeros(n, values.dtype), values[:-n]])[: len(values)]

    kind = [np.full(len(codes), n, np.uint64) for n in range(1, 7)]
    found = [
        (_mix(kind[0], word), place >= 0),
        (_mix(kind[1], shaped), place >= 0),
        (_mix(kind[2], back(shaped, 1), shaped), place >= 1),
        (_mix(kind[3], back(shaped, 2), back(shaped, 1), shaped), place >= 2),
        (_mix(kind[4], back(word, 1), word), place >= 1),
        (_mix(kind[5], back(word, 2), back(word, 1), word), place >= 2),
    ]
    for n in (1, 2, 3):
        found.append((np.full(len(codes), n, np.int64), (place >= n) & (back(word, n) == word)))
    return found


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes))
        for index, holds in features(codes, counts):
            total += self.weights[index] * holds
        logit = self.bias + SCALE * sums(total, counts) / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class FollowTheRegularisedLeader:
    """Per-coordinate online learning with L1 and L2 penalties."""

    def __init__(self, size: int, rate: float = 0.3, l1: float = 0.02, l2: float = 0.1) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros(size)
        self.n = np.zeros(size)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((0.1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, index: np.ndarray, value: np.ndarray, label: float) -> None:
        weights = self.weights(index)
        guess = 1 / (1 + np.exp(-np.clip(weights @ value, -30, 30)))
        slope = (guess - label) * value
        grown = np.sqrt(self.n[index] + slope**2) - np.sqrt(self.n[index])
        self.z[index] += slope - grown / self.rate * weights
        self.n[index] += slope**2


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> QualityModel:
    """Fit on at most `sample_rows` labelled documents, in one pass of a single task.

    Without labelled rows the model scores every text 0.5.
    """
    size = 2**BITS + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheRegularisedLeader(size)
        seen = WordCodes(word_code)
        for batch in batches:
            at = 0
            targets = batch["label"].to_pylist()
            for texts in text_slices(batch["text"].to_pylist()):
                codes, counts = seen.of(texts)
                start = 0
                parts = features(codes, counts)
                for n in counts.tolist():
                    own = [i[start : start + n][h[start : start + n]] for i, h in parts]
                    index, times = np.unique(np.concatenate(own), return_counts=True)
                    value = np.append(SCALE * times / max(n, 1), 1.0)
                    model.learn(np.append(index, size - 1), value, targets[at])
                    start += n
                    at += 1
        found = model.weights().astype(np.float32)
        yield pa.RecordBatch.from_pydict({"weights": [found.tobytes()]})

    sample = labelled_sample(docs, labels, "quality", sample_rows)
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "text")
    learned = ordered.mapInArrow(learn, "weights binary").first()
    found = np.frombuffer(learned[0], np.float32) if learned else np.zeros(size)
    return QualityModel(found[:-1], float(found[-1]))


def score(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """The documents with the probability that each is of good quality.

    Null and empty texts get the model's score for no words. A column of the same name is
    replaced; other columns, repeated rows and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    seen: list[WordCodes] = []

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen[:] = seen or [WordCodes(word_code)]
        for texts in batches:
            parts = [shared.value.scores(*seen[0].of(part)) for part in text_slices(list(texts))]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    rated = F.pandas_udf(rate, "double")
    return docs.withColumn(column, rated(F.coalesce("text", F.lit(""))))
