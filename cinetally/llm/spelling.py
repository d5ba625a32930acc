"""Groups of spelling variants: words one edit apart from a far more frequent word.

Candidates come from an asymmetric join. A word gives two disjoint chunks, its halves; another word gives all
its grams of the same length with their places. One inserted, deleted or replaced character leaves
at least one half whole and moves it by one place at most, so every near word shares a
half with a gram that starts within one place of it. Each pair met is then verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.shared import stored

#: Runs of Latin letters, accented ones included, once A-Z are in lower case.
LETTERS = "[a-z\\u00C0-\\u00FF]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words with the same chunk that one block compares with all others that have it.
TOGETHER = 2_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of letters in the texts, one row each: doc_id, word. Only A-Z are lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, other), word < other, of the distinct words with 2 or more characters that are one edit apart."""
    sized = words.select("word", F.length("word").alias("size"))
    half = F.expr("size div 2")
    halves = F.array(F.struct(F.lit(0).alias("start"), F.left("word", half).alias("chunk")), F.struct(half.alias("start"), F.substring("word", half + 1, half).alias("chunk")))
    chunks = sized.select("word", "size", F.explode(halves).alias("of")).select("word", "size", "of.*")

    # A gram answers to words of its own word's length, or one more or less, and has half their length.
    grams = sized.select("word", F.explode(F.expr("sequence(greatest(size - 1, 2), size + 1)")).alias("size"), F.col("size").alias("own_size"))
    grams = grams.select("word", "size", F.explode(F.expr("sequence(0, own_size - size div 2)")).alias("place"))
    grams = grams.select("word", "size", "place", F.expr("substring(word, place + 1, size div 2)").alias("chunk"))
    starts = F.array_distinct(F.filter(F.array(F.lit(0), half), lambda start: F.abs(F.col("place") - start) <= 1))
    grams = grams.withColumn("start", F.explode(starts)).drop("place").distinct()

    key = ["size", "start", "chunk"]
    crowded = chunks.groupBy(*key).agg(F.expr(f"count(*) div {TOGETHER}").alias("blocks")).where("blocks > 0")
    # Only chunks of many words are listed: at most one for each `TOGETHER` words and half.
    blocks = F.coalesce("blocks", F.lit(0))
    left = chunks.join(crowded, key, "left").withColumn("block", F.pmod(F.xxhash64("word"), blocks + 1))
    right = grams.join(crowded, key, "left").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks)))
    right = right.select(*key, "block", F.col("word").alias("other"))
    met = left.join(right, [*key, "block"]).where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    return met.select("word", "other").distinct()


def variants(runs: DataFrame, least_length: int = 6, least_times: int = 5, times_more: int = 5) -> DataFrame:
    """Each frequent word's more usual form, from a table with one row for each occurrence of a word.

    Words need `least_length` characters and `least_times` occurrences; null ones are ignored. A word's form is its most frequent near word (of
    equals the first in code-point order) if that has at least `times_more` times its occurrences, else null. Returns word,
    form, root (the last form of the chain that starts at the word), n, n_near (its near
    words) and form_n. Other columns of `runs` play no part.
    """
    if times_more < 2:
        raise ValueError("a form must be at least twice as frequent, or chains may not end")
    counted = runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= least_times))
    pairs = stored(near_words(words))
    both = pairs.union(pairs.select("other", "word")).join(words.toDF("other", "other_n"), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("fewer"), "other"))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(nearest, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("long")))
    follows = -F.col("best.fewer") >= times_more * F.col("n")
    found = stored(joined.select("word", "n", "n_near", F.when(follows, F.col("best.other")).alias("form"), F.when(follows, -F.col("best.fewer")).alias("form_n")))

    # Each turn doubles how far the roots reach; chains are short, as every form is far more frequent than the last.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.toDF("root", "further")
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
