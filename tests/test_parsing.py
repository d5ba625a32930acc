"""Line rules of the rating and catalog parsers, token rules, and report formats.

Every line below is made up for the test, including the malformed ones.
"""

from pyspark.sql import functions as F

from cinetally.functions.text import release_year, tokens, zero_pad
from cinetally.sources.catalog import catalog, classify_movie_lines
from cinetally.sources.ratings import classify_rating_lines


def lines_df(spark, lines, path="f.csv"):
    return spark.createDataFrame([(path, i + 1, s) for i, s in enumerate(lines)],
                                 "path string, line_no bigint, line string")


def test_rating_line_rules(spark):
    lines = [
        "﻿userId,movieId,rating,timestamp",   # header with byte-order mark
        "userId,movieId,rating,timestamp",         # repeated header
        "9",                                       # no movie id
        "",                                        # blank
        "9,,4.0,0",                                # empty movie id
        "9,1",                                     # no rating: valid, null rating
        "9,1,4.0,0,extra",                         # extra field ignored
        '"7","017","3.5","1430162359"',            # every field quoted
        "5, 17, 4.5 ,12",                          # spaces: id kept, rating trimmed
        "5,17,abc,12", "5,17,NaN,12", "5,17,Infinity,12", "5,17,4.5e0,x",
        "5,17,4,-1",
    ]
    rows = {r.line_no: r for r in classify_rating_lines(lines_df(spark, lines)).collect()}
    assert rows[1].kind == "header" and rows[2].kind == "header"
    assert [rows[i].kind for i in (3, 4, 5)] == ["rejected"] * 3
    assert rows[6].kind == "valid" and rows[6].rating is None and rows[6].reason == "missing_rating"
    assert rows[7].rating == 4.0 and rows[7].ts.year == 1970 and rows[7].reason is None
    assert (rows[8].user_id, rows[8].movie_id, rows[8].rating) == ("7", "017", 3.5)
    assert rows[9].movie_id == " 17" and rows[9].rating == 4.5
    assert [rows[i].rating for i in (10, 11, 12)] == [None, None, None]
    assert rows[10].reason == "bad_rating"
    assert rows[13].rating == 4.5 and rows[13].ts is None and rows[13].reason == "bad_timestamp"
    assert rows[14].rating == 4.0 and rows[14].ts is None


def test_catalog_rules(spark):
    lines = [
        "movieId,title,genres",
        '7,"Plain",X',
        '8,12" Single,X',
        "9,,Drama",
        "10",
        "11,Beta,X", "11,Alpha,Y", "11,Beta,Z",
        "12,My movieId Story",
        '13,"Say ""Hi"", Bo",Comedy|Drama,extra',
        "14,\tTabbed  ,X",
    ]
    df = lines_df(spark, lines)
    kinds = {r.line_no: (r.kind, r.reason) for r in classify_movie_lines(df).collect()}
    assert kinds[1] == ("header", None)
    assert kinds[4] == ("rejected", "missing_title")
    assert kinds[5] == ("rejected", "missing_title")
    got = {r.movie_id: (r.title, r.genres) for r in catalog(df).collect()}
    assert got["7"] == ("Plain", "X")
    assert got["8"] == ('12" Single', "X")
    assert got["11"] == ("Beta", "Z")
    assert got["12"] == ("My movieId Story", None)
    assert got["13"] == ('Say "Hi", Bo', "Comedy|Drama")
    assert got["14"] == ("\tTabbed  ", "X")
    assert "9" not in got and "10" not in got


def test_tokens_keep_unusual_spaces(spark):
    text = "a\u000bb c d e　f\tg\fh  i\r\nj"
    row = spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t")).alias("w")).first()
    assert row.w == ["a\u000bb", "c d", "e　f", "g", "h", "i", "j"]


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([(1,), (11,), (100000,), (2147483648,)], "n bigint")
    assert [r.p for r in df.select(zero_pad(F.col("n")).alias("p")).collect()] == [
        "00001", "00011", "100000", "2147483648"]


def test_release_year(spark):
    titles = ["Road (2001)", "Road (2001)  \t", "Road (2001) x", "(1999) Road", "Road (01)", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r.y for r in df.select(release_year(F.col("t")).alias("y")).collect()] == [
        2001, 2001, None, None, None, None]


def test_read_text_files_and_key_value_reports(spark, tmp_path):
    from cinetally.sources.reports import read_key_value
    from cinetally.sources.tables import read_text_files

    root = tmp_path / "text"
    (root / "000").mkdir(parents=True)
    (root / "000" / "doc-1.txt").write_bytes("one two\r\nthree\rfour\n\nfive\n".encode())
    (root / "000" / "doc-2.txt").write_bytes("no final newline".encode())
    got = sorted((r.path, r.line_no, r.line) for r in read_text_files(spark, str(root)).collect())
    assert got == [("000/doc-1.txt", 1, "one two"), ("000/doc-1.txt", 2, "three"),
                   ("000/doc-1.txt", 3, "four"), ("000/doc-1.txt", 4, ""),
                   ("000/doc-1.txt", 5, "five"), ("000/doc-2.txt", 1, "no final newline")]
    report = tmp_path / "report"
    report.mkdir()
    # A title holding a tab, and a line without any tab (null title).
    (report / "part-00000").write_text("00011\tA\tB\n00002\n", encoding="utf-8")
    rows = [(r.key, r.value) for r in read_key_value(spark, str(report)).collect()]
    assert rows == [("00011", "A\tB"), ("00002", None)]
