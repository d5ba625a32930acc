"""Text files read in splits: names, line numbers and jobs that run on them."""

from cinetally.__main__ import main
from cinetally.plans import core, inputs
from cinetally.sources.tables import TextFolder, read_text_files


def test_lines_of_split_files_are_numbered(spark, tmp_path):
    names = ["a b+c%20d.txt", "é/plain.txt", "part.txt"]
    ends = ["\n", "\r\n", "\r"]
    want = []
    for name, end in zip(names, ends, strict=True):
        lines = [f"{name} {'x' * (n % 37)}" if n % 11 else "" for n in range(3_000)]
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((end.join(lines) + end).encode())
        want += [(name, n, line) for n, line in enumerate(lines, 1)]
    (tmp_path / "in" / "empty.txt").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = [tuple(r) for r in read_text_files(spark, str(tmp_path / "in")).collect()]
        through = read_text_files(spark, str(tmp_path / "in"), across_files=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found) == sorted(want)
    assert [(r.path, r.line) for r in sorted(through, key=lambda r: r.line_no)] == [(p, x) for p, _, x in sorted(want)]
    assert sorted(r.line_no for r in through) == list(range(1, 9_001))


def test_reports_from_text_files(spark, tmp_path):
    files = {
        "movie_lines/m 1.csv": 'movieId,title,genres\n1,"Road, The",Drama\n2,Sea,Drama\n',
        "rating_lines/a%+.csv": "﻿userId,movieId,rating,timestamp\n" + "5,1,4.5,7\r\n" * 11 + "5,9,4.5,7\n,2,1.0,7",
        "text_lines/t.txt": "b a\tb\n\n",
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    rows = core.reports_from_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted((r.report, r.line_no, r.line) for r in rows) == [
        ("popularity_ranking", 1, "00001\tSea"), ("popularity_ranking", 2, "00011\tRoad, The"),
        ("review_counts", 1, "1\t11"), ("review_counts", 2, "2\t1"), ("review_counts", 3, "9\t1"),
        ("top_rated", 1, '"Road, The"\t 4.5 11'), ("word_count", 1, "a\t1"), ("word_count", 2, "b\t2"),
    ]
    # The same from the shell, with a folder for the report; any job reads text files.
    main(["word_count", str(tmp_path / "in"), str(tmp_path / "rows"), "--text-files", "--report", str(tmp_path / "words")])
    assert spark.read.text(str(tmp_path / "words")).count() == 2
    assert core.ingest_ratings(spark, TextFolder(tmp_path / "in")).where("line_no > 0").count() == 13


def test_reports_with_titles_share_one_reading_of_the_ratings(spark, tmp_path, monkeypatch):
    # Made-up files: movie 1 is rated well, movie 2 has no readable rating and movie 3 is not in the catalog.
    files = {"movie_lines/m.csv": ["1,One,Drama", '2,"Two, too",Drama'], "text_lines/t.txt": ["a b a"],
             "rating_lines/r.csv": [f"{i},{movie},{rating},{i}" for i in range(12)
                                    for movie, rating in ((1, 4.5), (2, "x"), (3, 5))] + ["1,1,,1"]}
    for name, lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    read, real = [], inputs.ratings
    monkeypatch.setattr(inputs, "ratings", lambda *a, **b: read.append(a) or real(*a, **b))
    rows = core.reports_from_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("report", "line_no")
    found = {}
    for row in rows.collect():
        found.setdefault(row.report, []).append(row.line)
    assert found == {
        "popularity_ranking": ["00012\tTwo, too", "00013\tOne"], "top_rated": ['One\t 4.5 12'],
        "review_counts": ["1\t13", "2\t12", "3\t12"], "word_count": ["a\t2", "b\t1"]}
    assert len(read) == 1
