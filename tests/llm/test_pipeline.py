"""All stages on a small table with null, empty, repeated and nearly equal texts."""

from zlib import crc32

import corpus_pipeline
from cinetally.llm import quality, queries


def tables(spark, folder, labels):
    long = " ".join(f"word{n}" for n in range(200))
    texts = [None, "", "", long, long, long.replace("word9 ", "edited "), "Something else, quite short.", "word " * 30_000]
    docs = [(n, text, "en", None if n % 2 else "s", len(text or "")) for n, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_one_of_each_text(spark, tmp_path):
    tables(spark, tmp_path, [])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    # Without labels nothing is rejected; the first of each group of copies stays.
    assert sorted(set(pieces.doc_id)) == [0, 3, 6, 7]
    for doc_id, own in pieces.groupby("doc_id"):
        assert own.length.sum() == own.doc_tokens.iloc[0], doc_id
        assert len(own.doc_tokens.unique()) == 1


def test_filters_return_whole_rows_of_the_documents(spark, tmp_path):
    tables(spark, tmp_path, [(n, 1, 0) for n in range(8)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert set(map(tuple, kept.collect())) <= set(map(tuple, docs.collect()))


def test_scores_of_the_queries(spark, tmp_path):
    tables(spark, tmp_path, [(n, n % 2, 0) for n in range(8)])
    docs, labels = (spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("documents", "labels"))
    expected = {r.doc_id: r.s for r in quality.score(docs, quality.train(docs, labels), "s").collect()}
    rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.score for r in rows} == expected
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    # Checksums of these ids leave 1 when divided by 3.
    assert [r.doc_id for r in sorted(rows) if r.held_out] == [n for n in range(8) if crc32(b"%d" % n) % 3 == 1]
