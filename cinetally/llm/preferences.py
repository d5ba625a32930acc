"""Preference examples from pairs of conversations, built from Spark functions only.

Each pair has a chosen and a rejected conversation. The turns that both begin with are rendered
once, as the prompt; what follows is rendered for each side as its completion. Only the
assistant's own words in a completion are to be learned; everything else is masked.

Turns stay rows, so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
FIRST = -(2**63)


def rendered(turns: DataFrame, part: Column) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), role, F.lit(MIDDLE))
    learned = (part != "prompt") & (role == "assistant")
    return turns.select(
        "pair_id",
        part.alias("part"),
        "turn",
        "role",
        F.concat(head, text, F.lit(END)).alias("segment"),
        F.when(learned, F.length(head)).alias("learn_from"),
        F.when(learned, F.length(head) + F.length(text) + len(END) - 1).alias("learn_to"),
    )


def preference_segments(turns: DataFrame) -> DataFrame:
    """The rendered turns of all pairs: pair_id, part, turn, role, segment, learn_from, learn_to.

    `turns` has pair_id, side ("chosen" or "rejected"), turn, role and text. `part` is "prompt",
    "chosen" or "rejected"; an example is its segments in the order of `turn`. The characters
    from `learn_from` up to `learn_to` count for training (the words and the end mark), both are null for
    masked segments.

    Null turn numbers come first, a null role or text is empty, and null pair ids are one
    pair. If a turn number repeats, all its rows are kept and compared together. Two equal conversations
    are all prompt; if one side is missing, the other is all completion.
    """
    place = F.coalesce(F.col("turn").cast("long"), F.lit(FIRST))
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    content = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    # Sums of two hashes tell whether both sides have the same rows at a turn, whatever their number.
    sums = [F.sum(sign * F.xxhash64(*content, F.lit(seed)).cast("decimal(20,0)")) for seed in (1, 2)]
    turn = turns.groupBy("pair_id", place.alias("place")).agg(F.sum(sign).alias("n"), *[s.alias(f"h{i}") for i, s in enumerate(sums)])
    parted = turn.groupBy("pair_id").agg(F.min(F.when(F.expr("n <> 0 OR h0 <> 0 OR h1 <> 0"), F.col("place"))).alias("parted"))
    parted = parted.withColumnRenamed("pair_id", "_pair")
    both = turns.join(parted, F.col("pair_id").eqNullSafe(F.col("_pair")))
    common = F.col("parted").isNull() | (place < F.col("parted"))
    kept = both.where(~common | (F.col("side") == "chosen"))
    return rendered(kept, F.when(common, F.lit("prompt")).otherwise(F.col("side")))
