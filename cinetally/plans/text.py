"""Free-text jobs: token counts, document frequency, indexes, bigrams and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import tokens
from cinetally.operators.ranking import top_k, top_per_group
from cinetally.operators.words import explode_tokens, word_count
from cinetally.plans import inputs


def word_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over the text of every document."""
    return word_count(inputs.documents(spark, folder), "text").orderBy("word")


def title_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over catalog titles, one title per movie id."""
    return word_count(inputs.catalog(spark, folder), "title")


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the text files and of the documents, merged per token."""
    text = explode_tokens(inputs.text_lines(spark, folder), "line").select(
        "word", F.lit(True).alias("from_text"))
    docs = explode_tokens(inputs.documents(spark, folder), "text").select(
        "word", F.lit(False).alias("from_text"))
    return text.unionByName(docs).groupBy("word").agg(
        F.count_if("from_text").alias("text_count"),
        F.count_if(~F.col("from_text")).alias("documents_count"),
        F.count(F.lit(1)).alias("word_count"))


def _file_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    occurrences = explode_tokens(inputs.text_lines(spark, folder), "line", keep=("path",))
    return occurrences.groupBy("path", "word").agg(F.count(F.lit(1)).alias("word_count"))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per token: files containing it and total occurrences."""
    per_file = _file_word_counts(spark, folder)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.sum("word_count").cast("long").alias("word_count"))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, the sorted distinct paths of the files containing it."""
    per_file = _file_word_counts(spark, folder)
    return per_file.groupBy("word").agg(F.array_sort(F.collect_list("path")).alias("paths"))


def top_words_per_file(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most frequent tokens of each text file."""
    ranked = top_per_group(_file_word_counts(spark, folder), ["path"],
                           [F.col("word_count").desc(), "word"], k)
    return ranked.select("path", F.col("rank").cast("int"), "word", "word_count")


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k tokens most characteristic of each text file: frequent in it, rare in the others.

    The score is the token's count in the file times ln(files / files with the token);
    tokens of every file are left out.
    """
    n_all = inputs.text_lines(spark, folder).agg(F.count_distinct("path")).first()[0]
    per_file = _file_word_counts(spark, folder)
    rare = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < n_all)
    score = F.round(F.col("word_count") * F.log(F.lit(float(n_all)) / F.col("n_files")), 6)
    ranked = top_per_group(per_file.join(rare, "word").withColumn("score", score), ["path"],
                           [F.col("score").desc(), "word"], k)
    return ranked.select("path", F.col("rank").cast("int"), "word", "word_count", "n_files", "score")


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent token pairs within lines."""
    t = tokens(F.col("line"))
    rows = inputs.text_lines(spark, folder).select(t.alias("t")).where(F.size("t") >= 2)
    pairs = F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("first"),
                         F.slice("t", 2, F.size("t") - 1).alias("second"))
    return (rows.select(F.explode(pairs).alias("p")).groupBy("p.first", "p.second")
            .agg(F.count(F.lit(1)).alias("n")))


def line_stats_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines, tokens and characters per text file."""
    rows = inputs.text_lines(spark, folder).select(
        "path", F.size(tokens(F.col("line"))).alias("n_tok"),
        F.char_length("line").alias("n_chr"))
    return rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("n_tok") == 0).alias("n_blank"),
        F.sum("n_tok").cast("long").alias("n_tokens"), F.sum("n_chr").cast("long").alias("n_chars"),
        F.max("n_chr").cast("long").alias("max_line_chars"))


def text_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least one token that occur two or more times."""
    lines = inputs.text_lines(spark, folder).where(F.size(tokens(F.col("line"))) > 0)
    per = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"),
                                    F.count_distinct("path").alias("n_files"),
                                    F.min("path").alias("first_path"))
    return per.where(F.col("n") >= 2)


def duplicate_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose whole content repeats an earlier file (smallest path of the group).

    Files are grouped by an order-sensitive fingerprint of their lines (two 64-bit
    hashes added over (line_no, line), plus the line count). Each file is then checked
    line by line against the smallest path of its group only, so equal content is
    exact and no group is expanded into all its pairs.
    """
    lines = inputs.text_lines(spark, folder)
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64(F.lit("salt"), "line", "line_no")
    prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("f1"), F.sum(h2.cast("decimal(38,0)")).alias("f2"))
    groups = prints.groupBy("n_lines", "f1", "f2").agg(F.min("path").alias("same_as"),
                                                        F.count(F.lit(1)).alias("n_files"))
    candidates = (prints.join(groups.where(F.col("n_files") > 1), ["n_lines", "f1", "f2"])
                  .where(F.col("path") != F.col("same_as")).select("path", "same_as", "n_lines"))
    mine = lines.join(candidates.select("path", "same_as"), "path")
    theirs = lines.select(F.col("path").alias("same_as"), "line_no",
                          F.col("line").alias("their_line"))
    mismatches = (mine.join(theirs, ["same_as", "line_no"], "left")
                  .where(~F.col("line").eqNullSafe(F.col("their_line")))
                  .select("path").distinct())
    return candidates.join(mismatches, "path", "left_anti")


def approx_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens with their counts (exact counts meet any error bound)."""
    counts = word_count(inputs.text_lines(spark, folder), "line")
    ranked = top_k(counts, [F.col("word_count").desc(), "word"], k)
    return ranked.select(F.col("rank").cast("int"), "word",
                         F.col("word_count").cast("double").alias("est_count"))


def approx_distinct_tokens(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact token total and a HyperLogLog++ estimate of distinct tokens."""
    occ = explode_tokens(inputs.text_lines(spark, folder), "line")
    return occ.agg(F.count(F.lit(1)).alias("n_tokens"),
                   F.approx_count_distinct("word", rsd).cast("double").alias("est_distinct"))
