"""The corpus operators applied to whole tables: `(spark, folder)` to a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import fingerprints, lexicon, minhash, neighbours, packing, quality, token_files, toxicity, vector_links, wrappers
from cinetally.llm.shared import held_out, shared_folder, table


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; `folder` defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's calibrated chance of being toxic; `predicted` is 1 from 0.7 on."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, table(spark, folder, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.expr("int(score >= 0.7) AS predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being of good quality; `predicted` is 1 from 0.5 on."""
    docs = table(spark, folder, "documents")
    scored = quality.score(docs, quality.train(docs, table(spark, folder, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.expr("int(score >= 0.5) AS predicted"))


def token_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files, reads them back and gives each document's place and checksum."""
    out = shared_folder(spark)
    token_files.write(table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), out, end_id=2)
    return token_files.read(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents packed into sequences of 1024 tokens, with checksums of their ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of the document with its second half replaced.

    The replacement comes from the start of the next document. `near_edited` and `near_next`
    estimate how alike the document is to its edited text and to the next document.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.withColumn("own", fingerprints.fingerprint(F.col("text")))
    half = F.expr("int(length(text) div 2)")
    edited = F.concat(F.expr("left(text, int(length(text) - length(text) div 2))"), F.left("next_text", half))
    both = fingerprints.with_next(own, ["text", "own"]).withColumn("edited", edited)
    both = both.withColumn("after", fingerprints.fingerprint(F.col("edited")))
    return both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("after")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own"), F.col("after")).alias("near_edited"),
        fingerprints.resemblance(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to; `kept` marks one document of each."""
    return minhash.near_duplicates(table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def word_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    encoded = lexicon.encode(table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))
    digests = {"ids": F.sha2("ids", 256), "decoded": F.sha2("decoded", 256)}
    return encoded.withColumns(digests).withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = wrappers.extract(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and connected groups among the embeddings of equal labels with a cosine of 0.98 or more."""
    return vector_links.vector_links(table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))
