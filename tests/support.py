"""Helpers for comparing Spark results with DuckDB reference SQL and with hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and not hasattr(v[0], "asDict"):
            return tuple(sorted((_norm(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return df.collect()


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 4))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def same_within_tolerance(a: Counter, b: Counter) -> bool:
    """Multisets equal, with floats compared at a relative tolerance of 1e-9."""
    xs = sorted(a.elements(), key=lambda r: repr(_coarse(r)))
    ys = sorted(b.elements(), key=lambda r: repr(_coarse(r)))
    return len(xs) == len(ys) and all(_close(x, y) for x, y in zip(xs, ys))


def assert_same(spark_df, data_dir: str, sql: str, columns: list[str] | None = None):
    cols, drows = duck_rows(data_dir, sql)
    columns = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    srows = spark_df.select(*columns).collect()
    a, b = normalise(srows), normalise(drows)
    if a != b and not same_within_tolerance(a, b):
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"spark rows {sum(a.values())} vs duckdb {sum(b.values())}; "
                             f"only in spark: {only_s}; only in duckdb: {only_d}")
