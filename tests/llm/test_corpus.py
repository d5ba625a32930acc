"""The corpus operators on small made-up tables, against exact values or brute force."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinetally.llm import fingerprints, lexicon, minhash, packing, preferences, quality, token_files, toxicity, vector_links, wrappers
from cinetally.llm.components import components
from cinetally.llm.queries import tokenizer_json
from cinetally.llm.shared import shared_folder

# Made-up texts with odd cases: null, empty, blank, special tokens, repeated rows and ids.
TEXTS = [None, "", "  ", "a  b\n c", "One two, three. Öl x½", "end<|endoftext|> of text", "word " * 3000]


def documents(spark, texts):
    rows = [(n, text, "en") for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None)], "doc_id long, text string, label string")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS).cache()


def encoded(name, text):
    return Tokenizer.from_str(tokenizer_json(name)).encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs):
    folder = shared_folder(spark)
    token_files.write(docs, tokenizer_json("byte_bpe_50k.json"), folder, end_id=2, parts=3)
    rows = token_files.read(spark, folder).orderBy("start").collect()
    want = [(None, "no id"), *sorted([*enumerate(TEXTS), (4, TEXTS[4])], key=lambda row: row[0])]
    assert [r.doc_id for r in rows] == [doc_id for doc_id, _ in want]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*encoded("byte_bpe_50k.json", text), 2] for _, text in want]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()


def test_packing_keeps_every_id_without_padding(docs):
    pieces = packing.pack(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, size=64).toPandas()
    assert pieces.length.sum() == sum(len(encoded("byte_bpe_50k.json", t)) + 1 for t in [*TEXTS, TEXTS[4], "no id"])
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert (window.offset == window.length.cumsum() - window.length).all()
        assert bin(window.length.sum()).count("1") == 1 and window.length.sum() <= 64


def test_lexicon_encodes_like_the_tokenizer(docs):
    tokenizer = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    got = {(r.doc_id, r.ids, r.decoded) for r in lexicon.encode(docs, tokenizer_json("word_bpe_49k.json"), size=3).collect()}
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (doc_id, " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)) in got


def test_near_copies_against_brute_force(spark):
    random = np.random.default_rng(5)
    words = [f"w{n}" for n in range(400)]
    texts = [None, "", "one two"]
    for _ in range(12):
        text = random.choice(words, 120).tolist()
        for edits in (0, 0, 1, 2, 5, 9):
            own = list(text)
            for place in random.integers(0, 120, edits):
                own[place] = "edited"
            texts.append(" ".join(own))
    sets = [{tuple((t or "").split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))} for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    docs = documents(spark, texts)
    got = {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == dict(enumerate(label))
    left = minhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(label)) + 1


def test_two_near_copies_in_a_crowded_bucket(spark):
    # One bucket of 600 texts, of which only two are alike.
    sets = [(n, [*range(100 * n, 100 * n + 50), *range(-50, 0)]) for n in range(600)]
    sets[411] = (411, [*sets[187][1][:-10], *range(-70, -60)])
    buckets = spark.createDataFrame([(n, 7, 1.0) for n in range(600)], "node long, band long, candidates double")
    found = minhash.linked(buckets, spark.createDataFrame(sets, "node long, own array<int>"), 0.8).collect()
    assert {tuple(r) for r in found} == {(n, 187 if n == 411 else n) for n in range(600)}


def test_fingerprints_estimate_likeness(spark, docs):
    texts = spark.createDataFrame([(" ".join(map(str, range(900))), " ".join(map(str, range(450, 1350))))], "a string, b string")
    prints = texts.select(fingerprints.fingerprint(texts.a, 256).alias("a"), fingerprints.fingerprint(texts.b, 256).alias("b"))
    found = prints.select(
        fingerprints.resemblance(prints.a, prints.b, 256), fingerprints.containment(prints.a, prints.b, 256), fingerprints.distinct_shingles(prints.a, 256)
    ).first()
    assert found[0] == pytest.approx(446 / 1346, abs=0.1) and found[1] == pytest.approx(446 / 896, abs=0.12) and found[2] == pytest.approx(896, rel=0.2)
    following = fingerprints.with_next(docs, ["text"]).where("doc_id IN (0, 6) OR doc_id IS NULL").collect()
    assert {(r.doc_id, r.next_text) for r in following} == {(None, None), (0, ""), (6, "no id")}


def test_vector_links(spark):
    # Made-up vectors: equal, scaled, zero, null, broken and of another label.
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [0.0, 1.0], 1), (5, [1.0, 0.0], 2), (6, [0.0, 0.0], 1), (7, None, 1)]
    rows += [(8, [float("nan"), 1.0], 1), (9, [1.0, 0.0], None), (10, [1.0, 0.0], 1), (11, [1.0, None], 1), (12, [1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.vector_links(vectors).collect()}
    assert got == {n: (3, 1) if n in (1, 2, 3, 10) else (0, n) for n in range(1, 13)}


def tight_groups(spark, size):
    """Two groups of near copies, a little apart from each other, and their links by brute force."""
    random = np.random.default_rng(3)
    middles = np.eye(32)[0] + np.array([[0.0], [0.175]]) * np.eye(32)[1]
    found = np.repeat(middles, size, axis=0) + random.normal(0, 0.004, (2 * size, 32))
    scaled = found / np.linalg.norm(found, axis=1, keepdims=True)
    rows = [(n, own, 1) for n, own in enumerate(found.tolist())]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), (scaled @ scaled.T >= 0.98).sum(axis=1) - 1


def test_links_between_tight_groups(spark):
    vectors, want = tight_groups(spark, 300)
    got = vector_links.vector_links(vectors).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == want.tolist() and set(got.component_id) == {0}


def test_a_large_tight_group_is_compared_in_small_blocks(spark, monkeypatch):
    vectors, want = tight_groups(spark, 300)
    monkeypatch.setattr(vector_links, "TOGETHER", 100)
    sizes = []
    dealt = vector_links.in_blocks
    monkeypatch.setattr(vector_links, "in_blocks", lambda members: sizes.append(dealt(members)) or sizes[0])
    got = vector_links.vector_links(vectors).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == want.tolist() and set(got.component_id) == {0}
    assert max(r["count"] for r in sizes[0].groupBy("label", "size", "cell", "part", "turn").count().collect()) < 300


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 100)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(n, 0) for n in range(41)} | {(100, 100)}


def test_page_text(spark):
    page = "<title>t</title><nav>Menu</nav><article class=a><h1>Head &amp; %d</h1><p>One <b>b</b>old<p>two\n x<!-- no --></article><footer>f</footer>"
    rows = [(n, "http://h.example/x", page % n) for n in range(3)] + [(3, None, None), (4, "", "<div>Only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    assert got == {0: "Head & 0 One bold two x", 1: "Head & 1 One bold two x", 2: "Head & 2 One bold two x", 3: "", 4: "Only"}


def test_page_text_of_hosts_with_several_layouts(spark):
    teaser = "<div class=intro><p>Welcome to all</p></div>"
    kinds = {
        "mixed": ["<article><p>Article %d</p></article>"] * 3 + ["<div class=content><p>Plain page %d</p></div>"],
        "plain": [teaser + "<div class=content><p>The longer text of page %d</p></div>"] * 9 + [teaser + "<div class=body><p>Another layout on page %d</p></div>"],
    }
    rows = [(f"{host} {n}", f"http://{host}.example/{n}", page % n) for host, pages in kinds.items() for n, page in enumerate(pages)]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    want = {f"mixed {n}": f"Article {n}" for n in range(3)} | {"mixed 3": "Plain page 3", "plain 9": "Another layout on page 9"}
    assert got == want | {f"plain {n}": f"The longer text of page {n}" for n in range(9)}


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    chosen = [("user", "hi"), ("assistant", "hello"), ("user", "why"), ("assistant", "because")]
    rejected = [*chosen[:3], ("assistant", "no")]
    rows = [(1, side, n, *turn) for side, turns in (("chosen", chosen), ("rejected", rejected)) for n, turn in enumerate(turns)]
    got = preferences.preference_segments(spark.createDataFrame(rows, "pair_id int, side string, turn int, role string, text string")).collect()
    assert sorted((r.part, r.turn) for r in got) == [("chosen", 3), ("prompt", 0), ("prompt", 1), ("prompt", 2), ("rejected", 3)]
    learned = {r.part: r.segment[r.learn_from : r.learn_to] for r in got if r.learn_from is not None}
    assert learned == {"chosen": "because<|im_end|>", "rejected": "no<|im_end|>"}


@pytest.mark.parametrize(("operator", "label"), [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_rows(spark, data_root, operator, label):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    scored = operator.score(docs, operator.train(docs, labels), "score").join(labels, "doc_id").select("doc_id", "score", label).toPandas()
    scored = scored[[zlib.crc32(str(n).encode()) % 3 == 1 for n in scored.doc_id]]
    assert ((scored.score >= 0.5) == (scored[label] == 1)).mean() > 0.97
    nothing = operator.score(documents(spark, TEXTS), operator.train(docs, labels.limit(0)), "score")
    assert nothing.count() == len(TEXTS) + 2 and nothing.where("score BETWEEN 0 AND 1").count() == len(TEXTS) + 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert minhash.near_duplicates(none).count() == fingerprints.with_next(none, ["text"]).count() == 0
    assert lexicon.encode(none, tokenizer_json("word_bpe_49k.json")).count() == 0
    assert packing.pack(none, tokenizer_json("byte_bpe_50k.json"), 0).count() == 0
    assert vector_links.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert wrappers.extract(spark.createDataFrame([], "url string, html string")).count() == 0
    folder = shared_folder(spark)
    token_files.write(none, tokenizer_json("byte_bpe_50k.json"), folder)
    assert token_files.read(spark, folder).count() == 0
