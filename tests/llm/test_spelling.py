"""Spelling variants against a comparison of all pairs of words."""

from collections import Counter

import numpy as np

from cinetally.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def plain_variants(words, length, times):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= length and n >= times}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    found = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return found


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TOGETHER", 7)
    random = np.random.default_rng(11)
    letters = list("abé÷")
    words = ["".join(random.choice(letters, random.integers(4, 9))) for _ in range(150)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "aaabaaa", "abcdef", "abcXdef", "bcdefg"]
    times = [int(4 * 3 ** random.integers(0, 6)) for _ in words]
    runs = [w for w, n in zip(words, times, strict=True) for _ in range(n)] + [None, ""]
    runs += ["korelen"] * 5 + ["korelan"] * 25 + ["korolan"] * 130
    table = spark.createDataFrame([(w, 1, "x") for w in runs], "word string, size int, chunk string")
    for length in (2, 6):
        found = {tuple(row) for row in spelling.variants(table, least_length=length).collect()}
        assert found == plain_variants(runs, length, 5)
        assert any(row[2] not in (row[0], row[1]) for row in found)
    assert spelling.variants(table.where("size > 1")).collect() == []


def test_letter_runs(spark):
    texts = [(1, "Don't STOP, Éa-ÀB ß9x"), (2, None), (3, ""), (None, "Hi"), (4, "ab " * 40_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, word string")
    found = Counter(map(tuple, spelling.letter_runs(docs).collect()))
    want = [(1, w) for w in ("don", "t", "stop", "Éa", "Àb", "ß", "x")] + [(None, "hi")] + [(4, "ab")] * 40_000
    assert found == Counter(want)
