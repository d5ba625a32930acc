"""Prepares a document table for training: filters, removes near copies and packs it.

`run` applies the stages in order. Each stage's result is written as Parquet to the shared
folder and read again as the documents of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import minhash, packing, quality, toxicity
from cinetally.llm.queries import tokenizer_json
from cinetally.llm.shared import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    model = quality.train(docs, table(spark, folder, "labels"))
    return quality.score(docs, model, "_quality").where("_quality >= 0.5").drop("_quality")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores below 0.7."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.7").drop("_toxicity")


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return minhash.without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of the documents, packed into sequences of 1024."""
    pieces = packing.pack(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
