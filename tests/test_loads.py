"""Incremental loads and upserts give one full pass's result however runs are split."""

import os
import tempfile

import pytest

from cinetally.plans import core, loads
from cinetally.sources import loads as load_store
from cinetally.sources.ratings import parse_ratings


def rating_files():
    # Made-up deliveries: repeats across files, a re-rating, headers and a reject.
    return {
        "ratings/a.csv": ["userId,movieId,rating,timestamp", "1,10,4.0,100", "2,10,3.0,100",
                          "1,11,2.0,50"],
        "ratings/b.csv": ["1,10,5.0,200", "1,10,4.0,100", "3,12,1.0,10", "x"],
        "ratings/c.csv": ["2,10,3.5,100", "1,11,2.0,50", "4,13,,5"],
    }


def movie_files():
    return {"movies/1.csv": ["movieId,title,genres", "10,Ten,X", "11,Eleven,Y", "12,,Z"],
            "movies/2.csv": ["10,Ten (fixed),X|Y", "13,Thirteen,Z"]}


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_load_resumes_without_loss_or_duplicates(spark, make_tables):
    folder = make_tables({"rating_lines": rating_files()})
    table = os.path.join(tempfile.mkdtemp(prefix="cinetally-load-"), "t")
    lines = spark.read.parquet(os.path.join(folder, "rating_lines.parquet"))
    # A run that stops after writing its data but before logging: invisible.
    first = load_store.pending_files(spark, lines, table, 1)
    parsed = parse_ratings(lines.join(first, "path", "left_semi"))
    parsed.rows.write.parquet(os.path.join(table, "data", "batch=stopped"))
    got = loads.incremental_ratings_load(spark, folder, table_dir=table, files_per_run=1)
    want = core.ingest_ratings(spark, folder)
    cols = ["path", "line_no", "user_id", "movie_id", "rating", "ts"]
    assert rows(got, cols) == rows(want, cols)
    # Running again finds nothing new.
    again = loads.incremental_ratings_load(spark, folder, table_dir=table, files_per_run=1)
    assert rows(again, cols) == rows(want, cols)
    rejected = load_store.read_loaded(spark, table, "rejected")
    assert rows(rejected, ["path", "line_no"]) == [("ratings/b.csv", 4)]


def test_latest_upsert_independent_of_runs(spark, make_tables):
    folder = make_tables({"rating_lines": rating_files()})
    cols = ["user_id", "movie_id", "rating", "ts", "n_versions"]
    one = rows(loads.latest_rating_upsert(spark, folder), cols)
    table = os.path.join(tempfile.mkdtemp(prefix="cinetally-up-"), "t")
    by_file = rows(loads.latest_rating_upsert(spark, folder, table_dir=table, files_per_run=1), cols)
    rerun = rows(loads.latest_rating_upsert(spark, folder, table_dir=table, files_per_run=1), cols)
    assert one == by_file == rerun
    got = {(u, m): (r, n) for u, m, r, _, n in one}
    assert got[("1", "10")] == (5.0, 3)
    assert got[("1", "11")] == (2.0, 2)
    assert ("4", "13") not in got


def test_catalog_upsert_in_path_order(spark, make_tables):
    folder = make_tables({"movie_lines": movie_files()})
    table = os.path.join(tempfile.mkdtemp(prefix="cinetally-cat-"), "t")
    cols = ["movie_id", "title", "genres", "source_path", "source_line_no"]
    by_file = rows(loads.catalog_upsert(spark, folder, table_dir=table, files_per_run=1), cols)
    rerun = rows(loads.catalog_upsert(spark, folder, table_dir=table), cols)
    assert by_file == rerun == [
        ("10", "Ten (fixed)", "X|Y", "movies/2.csv", 1),
        ("11", "Eleven", "Y", "movies/1.csv", 3),
        ("13", "Thirteen", "Z", "movies/2.csv", 2)]
    rejected = load_store.read_loaded(spark, table, "rejected")
    assert rows(rejected, ["path", "line_no", "reason"]) == [("movies/1.csv", 4, "missing_title")]


def test_catalog_history_versions(spark, make_tables):
    folder = make_tables({"movie_lines": {
        "m/1.csv": ["1,A,X", "1,A,X", "1,B,X", "2,C,"],
        "m/2.csv": ["1,B,Y", "1,B,Y", "2,C,"]}})
    cols = ["movie_id", "version", "title", "genres", "from_path", "from_line_no", "to_path"]
    got = rows(loads.catalog_history(spark, folder), cols)
    table = os.path.join(tempfile.mkdtemp(prefix="cinetally-hist-"), "t")
    by_file = rows(loads.catalog_history(spark, folder, table_dir=table, files_per_run=1), cols)
    assert by_file == got
    assert got == [("1", 1, "A", "X", "m/1.csv", 1, "m/1.csv"),
                   ("1", 2, "B", "X", "m/1.csv", 3, "m/2.csv"),
                   ("1", 3, "B", "Y", "m/2.csv", 1, None),
                   ("2", 1, "C", None, "m/1.csv", 4, None)]


def test_late_ratings(spark, make_tables):
    folder = make_tables({"rating_lines": {
        "r/1.csv": ["1,1,4.0,1000000"],
        "r/2.csv": ["1,2,4.0,900000", "1,3,4.0,950000", "1,4,4.0,2000000"],
        "r/3.csv": ["1,5,4.0,1913599"]}})
    got = rows(loads.late_ratings_report(spark, folder), ["path", "line_no", "lateness_seconds"])
    assert got == [("r/2.csv", 1, 100000), ("r/3.csv", 1, 86401)]


def test_dedupe_events(spark, make_tables):
    folder = make_tables({"rating_lines": {
        "r/1.csv": ["1,1,4,10", '"1","1","4.0","10"', "1,1,4.5,10"],
        "r/0.csv": ["1,1,4.0,10", "2,1,,"]}})
    got = rows(loads.dedupe_rating_lines(spark, folder),
               ["user_id", "movie_id", "rating", "copies", "first_path", "first_line_no"])
    assert got == [("1", "1", 4.0, 3, "r/0.csv", 1), ("1", "1", 4.5, 1, "r/1.csv", 3),
                   ("2", "1", None, 1, "r/0.csv", 2)]


def test_unreadable_log_stops_the_load(spark, make_tables):
    folder = make_tables({"rating_lines": rating_files()})
    table = os.path.join(tempfile.mkdtemp(prefix="cinetally-load-"), "t")
    loads.incremental_ratings_load(spark, folder, table_dir=table)
    logged = [f for f in os.listdir(os.path.join(table, "log")) if f.startswith("part-")]
    assert len(logged) == 1
    # Made-up damage: the log can't be read any more.
    with open(os.path.join(table, "log", logged[0]), "wb") as file:
        file.write(b"broken")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        loads.incremental_ratings_load(spark, folder, table_dir=table).count()


def test_small_delivery_rewrites_few_buckets(spark, make_tables, tmp_path, monkeypatch):
    import os

    from cinetally.plans import loads
    from cinetally.sources import loads as source

    first = {"m/1.csv": [f"{n},Title {n},Drama" for n in range(400)]}
    table = str(tmp_path / "table")
    loads.catalog_upsert(spark, make_tables({"movie_lines": first}), table_dir=table)
    (full,) = os.listdir(os.path.join(table, "state"))
    assert len([f for f in os.listdir(os.path.join(table, "state", full)) if f.startswith("bucket=")]) == 64

    later = make_tables({"movie_lines": first | {"m/2.csv": ["7,Changed,Drama", "900,New,Drama"]}})
    # A run that stops before its log entry leaves the table as it was.
    log = source._log_files
    monkeypatch.setattr(source, "_log_files", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    try:
        loads.catalog_upsert(spark, later, table_dir=table)
    except OSError:
        pass
    assert source.current_state(spark, table).where("title = 'Changed'").isEmpty()
    monkeypatch.setattr(source, "_log_files", log)

    merged = loads.catalog_upsert(spark, later, table_dir=table)
    newest = max(os.listdir(os.path.join(table, "state")))
    assert len([f for f in os.listdir(os.path.join(table, "state", newest)) if f.startswith("bucket=")]) <= 2
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, loads.catalog_upsert(spark, later).collect()))
    assert merged.count() == 401
    rejected = make_tables({"movie_lines": {"m/1.csv": ["no title"]}})
    assert loads.catalog_upsert(spark, rejected).count() == 0
