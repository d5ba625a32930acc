"""The manifest against a plain construction of the same trees."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinetally.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The top of a tree, and each node's siblings before and after it, level by level."""
    paths = [[] for _ in nodes]
    place = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place, strict=True):
            start = at // 16 * 16
            path.append((nodes[start:at], nodes[at + 1 : start + 16]))
        place = [at // 16 for at in place]
        nodes = [digest("".join(nodes[at : at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_manifest(rows, change):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(row) for row in groups[source]]) for source in sources]
    root, outer = climb([subroot for subroot, _ in trees])
    found = []
    for source, (subroot, paths), above in zip(sources, trees, outer, strict=True):
        for row, path in zip(groups[source], paths, strict=True):
            now = leaf(change(row))
            for before, after in path + above:
                now = digest("".join([*before, now, *after]))
            proof = digest("".join("".join(b + a) for b, a in path + above))
            found.append((row[0], leaf(row), subroot, root, proof, now, now == root))
    return found


ODD_ROWS = [
    (None, "b", None, None, None), (7, None, "en", 0, ""), (7, None, "en", 0, ""), (7, None, "en", 3, "Äbc"),
    (9, "", "de", 1, "X"), (2**60 + 1, "é", "de", 5, "long " * 50_000),
]


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_equals_plain_trees(spark, height):
    rows = ODD_ROWS + [(n, "a", "en", n, f"Text {n}") for n in range(300)] + [(n, f"s{n:03}", "fr", n, "t") for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"tree": F.lit(1), "place": F.lit(2), "digest": F.lit(None)}).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = [tuple(row) for row in merkle.manifest(docs, received={"text": changed}, height=height).collect()]

    def change(row):
        return (*row[:4], row[4].lower()) if row[0] is not None and row[0] % 3 == 0 and row[4] is not None else row

    assert sorted(found, key=str) == sorted(plain_manifest(rows, change), key=str)
    assert {row[-1] for row in found} == {True, False}


def test_unchanged_rows_are_verified(spark):
    docs = spark.createDataFrame([(1, "a", None, 1, "x")], "doc_id int, source string, lang string, n_chars int, text string")
    (only,) = merkle.manifest(docs).collect()
    assert only.verified and only.leaf == only.subroot == only.root and only.proof_sha256 == digest("")
    assert merkle.manifest(docs.where("doc_id > 1")).collect() == []
