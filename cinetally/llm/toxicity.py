"""Toxicity: gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of a lexicon of abusive words and word beginnings, its hits near
words that address the reader, and rates of capitals, punctuation and obfuscated words. The
lexicon is learned from one part of the labelled rows, the trees from a second and the
calibration from a third, so that none is judged on what it was built from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.shared import WordCodes, labelled_sample, stored, sums, text_slices

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = set(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
#: Characters often written in place of letters.
LOOK_ALIKE = str.maketrans("013457@$!|", "oieastasil")
PREFIXES = range(4, 9)
NEAR = 4

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_INSIDE = re.compile(r"(?<=[^\W\d_])[\d@$!|*._-]+(?=[^\W\d_])")
_MARKS = re.compile(r"[^\w\s]")


def plain(word: str) -> tuple[str, bool]:
    """The word in lower case without outer punctuation; whether symbols stood in for letters."""
    core = _EDGES.sub("", word).lower()
    if core.isalpha():
        return core, False
    if not _INSIDE.search(core):
        return core, False
    return re.sub(r"[\W\d_]", "", core.translate(LOOK_ALIKE)), True


def entries(word: str) -> list[str]:
    """The lexicon entries that a word can match: itself and its beginnings."""
    return [f"{word} ", *(word[:n] for n in PREFIXES if n < len(word))]


def learn_lexicon(texts: Iterator[tuple[str, float]], size: int = 2_000) -> dict[str, float]:
    """Entries that mark abusive texts, with their log odds. Abusive texts must come first.

    A text with the same words as an earlier one counts as a copy and isn't counted again.
    """
    bad: Counter[str] = Counter()
    good: Counter[str] = Counter()
    seen: set[tuple[int, float]] = set()
    n_bad = n_good = 0
    for text, label in texts:
        words = {plain(word)[0] for word in text.split()} - {""}
        copy = (hash(frozenset(words)), label)
        if copy in seen:
            continue
        seen.add(copy)
        own = {entry for word in words for entry in entries(word)}
        if label:
            bad.update(own)
            n_bad += 1
        else:
            if not n_good:
                bad = Counter({entry: n for entry, n in bad.items() if n >= 3})
            good.update(own & bad.keys())
            n_good += 1
    odds = {
        entry: log((n + 0.5) / (n_bad + 1)) - log((good[entry] + 0.5) / (n_good + 1))
        for entry, n in bad.items()
        if n >= 3
    }
    strong = sorted((e for e in odds if odds[e] >= 1.5), key=lambda e: (-odds[e] * bad[e], e))
    return {entry: odds[entry] for entry in strong[:size]}


class Features:
    """Dense features of texts, read off one small number for each distinct word."""

    NAMES = ("density", "weight", "hits", "strongest", "addressed", "capitals", "marks", "obfuscated", "words")

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.codes = WordCodes(self.code)

    def code(self, word: str) -> int:
        core, obfuscated = plain(word)
        weight = max((self.lexicon.get(entry, 0.0) for entry in entries(core)), default=0.0)
        flags = (core in SECOND_PERSON) | (len(core) > 1 and word.isupper()) << 1 | obfuscated << 2
        return int(weight * 1000) << 8 | min(len(_MARKS.findall(word)), 31) << 3 | flags

    def of(self, texts: list[str]) -> np.ndarray:
        codes, counts = self.codes.of(texts)
        text = np.repeat(np.arange(len(counts)), counts)
        weight = (codes >> 8) / 1000
        hit = weight > 0
        addressed = np.zeros(len(codes), bool)
        you = np.flatnonzero(codes & 1)
        for step in range(-NEAR, NEAR + 1):
            near = you + step
            kept = (near >= 0) & (near < len(codes))
            near, source = near[kept], you[kept]
            addressed[near[text[near] == text[source]]] = True
        strongest = np.zeros(len(counts))
        np.maximum.at(strongest, text[hit], weight[hit])
        n = np.maximum(counts, 1)
        return np.column_stack([
            1000 * sums(hit, counts) / n, 1000 * sums(weight, counts) / n, sums(hit, counts), strongest,
            sums(hit & addressed, counts), sums(codes >> 1 & 1, counts) / n, sums(codes >> 3 & 31, counts) / n,
            sums(codes >> 2 & 1, counts) / n, np.log1p(counts),
        ])


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def with_features(docs: DataFrame, lexicon: dict[str, float], column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept: list[Features] = []

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept[:] = kept or [Features(shared.value)]
        for texts in batches:
            parts = [kept[0].of(part) for part in text_slices(list(texts))]
            yield pd.Series(list(np.concatenate(parts)) if parts else [])

    measured = F.pandas_udf(measure, "array<double>")
    return docs.withColumn(column, array_to_vector(measured(F.coalesce("text", F.lit("")))))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most `sample_rows` labelled documents.

    If the trees' part of them lacks abusive or clean texts, the model has no trees and scores 0; if the
    calibration's part does, the trees' own probabilities count.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["text"].to_pylist(), b["label"].to_pylist(), strict=True))
        found = learn_lexicon(rows)
        yield pa.RecordBatch.from_pydict({"entry": list(found), "odds": pa.array(found.values(), pa.float64())})

    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(8))
    sample = stored(labelled_sample(docs, labels, "toxic", sample_rows).withColumn("part", part))
    first = sample.where("part < 4").repartition(1).sortWithinPartitions(F.desc("label"), "doc_id", "text")
    lexicon = {r.entry: r.odds for r in first.mapInArrow(learn, "entry string, odds double").collect()}
    rows = stored(with_features(sample.where("part >= 4"), lexicon, "features").drop("text").coalesce(2))
    trees, rest = rows.where("part < 7"), rows.where("part = 7")
    if trees.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None)
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, cacheNodeIds=False).fit(trees.cache())
    trees.unpersist()
    if rest.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, model, None)
    guessed = model.transform(rest).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, model, IsotonicRegression(featuresCol="raw").fit(guessed))


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity_score") -> DataFrame:
    """The documents with the calibrated probability that each is toxic.

    Null texts count as empty. A column of the same name is replaced; other columns,
    repeated rows and null ids stay as they are.
    """
    if model.trees is None:
        return docs.withColumn(column, F.lit(0.0))
    names = {name: f"_toxicity_{name}" for name in ("features", "margin", "chance", "guess", "raw", "calibrated")}
    trees = model.trees.copy().setFeaturesCol(names["features"]).setPredictionCol(names["guess"])
    trees = trees.setRawPredictionCol(names["margin"]).setProbabilityCol(names["chance"])
    guessed = trees.transform(with_features(docs, model.lexicon, names["features"]))
    guessed = guessed.withColumn(names["raw"], vector_to_array(names["chance"])[1])
    if model.calibration is None:
        return guessed.withColumn(column, F.col(names["raw"])).drop(*names.values())
    calibrate = model.calibration.copy().setFeaturesCol(names["raw"]).setPredictionCol(names["calibrated"])
    return calibrate.transform(guessed).withColumn(column, F.col(names["calibrated"])).drop(*names.values())
