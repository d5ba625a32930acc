"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import datetime
import math

import duckdb


def duckdb_rows(folder: str, sql: str, tables=("rating_lines", "movie_lines", "text_lines",
                                               "documents")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(rows, cols):
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, cols):
    return [r.asDict() for r in df.select(*cols).collect()]


def assert_same(df, folder, sql):
    cols, expected = duckdb_rows(folder, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = normalized(spark_rows(df, cols), cols)
    want = normalized(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
