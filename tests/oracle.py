"""Comparison of Spark results with cross-check SQL run in DuckDB."""

import datetime
import decimal
import math

import duckdb

TABLES = ("shop_events", "event_feed", "user_features", "user_points", "segment_model")


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def assert_same(df, root, sql, digits=9, rel=1e-9):
    names, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names]
    got = df.collect()
    assert len(got) == len(expected), (len(got), len(expected))
    exp = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=repr)
    act = sorted((tuple(_norm(x, digits) for x in r) for r in got), key=repr)
    for a, e in zip(act, exp):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (a, e)
            else:
                assert x == y, (a, e)
