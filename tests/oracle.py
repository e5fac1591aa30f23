"""Comparing a Spark result with reference SQL run by DuckDB.

Rows are matched on their exact columns first; floating-point columns are
then compared with a tolerance, since engines add in different orders.
"""

import datetime
import math

import duckdb

TABLES = ("crop_samples", "farm_readings", "weather_replies", "advice_requests")
REL_TOL = 1e-9
ABS_TOL = 1e-9


def connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _cell(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _cell(v)) for k, v in value.items()))
    return value


def _exact(row):
    return tuple("<float>" if isinstance(v, float) else repr(v) for v in row)


def _floats(row):
    return tuple(v for v in row if isinstance(v, float))


def _approx_key(row):
    return tuple(("NaN" if math.isnan(v) else round(v, 3)) if isinstance(v, float) else repr(v) for v in row)


def normalise(records):
    rows = [tuple(_cell(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: (_exact(r), _approx_key(r)))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(data_dir: str, sql: str):
    con = connect(data_dir)
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def assert_same(df, data_dir: str, sql: str):
    columns, expected = duck_rows(data_dir, sql)
    assert columns == df.columns, (columns, df.columns)
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, mismatches[:3]
