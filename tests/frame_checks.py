"""Comparing frames with DuckDB statements, and looking into plans."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter

import duckdb

TABLES = ("loan_export", "customer_export", "loan_extract", "loan_arrivals", "orders", "customer")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, folder: str, tables=TABLES) -> Counter:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, sql: str, folder: str) -> None:
    """The Spark frame and the DuckDB statement give the same multiset of rows."""
    got, want = rows_of(df), duck_rows(sql, folder)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_UDF_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def runs_python(df) -> bool:
    """True when the physical plan of ``df`` evaluates Python functions."""
    plan = plan_text(df)
    return any(node in plan for node in PYTHON_UDF_NODES)
