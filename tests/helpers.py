"""Shared helpers for the tests: table folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

PROJECT_TABLES = ["product_catalog", "subscribers", "holdings", "new_sales", "closings",
                  "report_hist", "subscriber_activity", "model_scores", "student_scores",
                  "code_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(sql: str, data_dir: str, tables=PROJECT_TABLES):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in reference: {only_b}"


def _exact(v):
    """Row value for comparison; floats are kept as floats (compared with a tolerance)."""
    if isinstance(v, float) and not math.isnan(v):
        return v
    if hasattr(v, "item") and not isinstance(v, (Decimal, dt.date)):
        return _exact(v.item())
    return _norm(v)


def _sort_key(row):
    return tuple((1, round(x, 6)) if isinstance(x, float) else (0, repr(x)) for x in row)


def same_rows(a, b) -> bool:
    """Multiset equality of rows, with floats equal within a relative 1e-9."""
    if len(a) != len(b):
        return False
    sa = sorted((tuple(_exact(x) for x in r) for r in a), key=_sort_key)
    sb = sorted((tuple(_exact(x) for x in r) for r in b), key=_sort_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


def assert_same_rows(df, sql: str, data_dir: str):
    got_rows, want_rows = spark_rows(df), duckdb_rows(sql, data_dir)
    if not same_rows(got_rows, want_rows):
        raise AssertionError(diff(normalise(got_rows), normalise(want_rows)))
