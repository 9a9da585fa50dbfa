"""Shared fixtures: one local Spark session and DuckDB over the raw tables.

The folder holding the sample tables comes from the ``TEST_DATA_DIR``
environment variable; it must contain ``sf0.001`` and ``odd`` (a small copy
with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

RAW_TABLE_NAMES = (
    "shop_sales",
    "grocery_orders",
    "grocery_lines_prior",
    "grocery_lines_train",
    "grocery_products",
    "grocery_aisles",
    "grocery_departments",
    "landing_files",
)

UNFIXED_COLUMNS = {"_gold_ts", "_silver_ts"}


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_test_session():
    """A local session with its own scratch warehouse and checkpoint folders."""
    from retailflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="retailflow-tests",
        shuffle_partitions=4,
        conf={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


@pytest.fixture(scope="session")
def spark():
    session = make_test_session()
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == int(v) and abs(v) < 2**53:
            return ("n", int(v))
        return ("n", v)
    if isinstance(v, int):
        return ("n", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def normalized_rows(rows, columns):
    keep = [i for i, c in enumerate(columns) if c not in UNFIXED_COLUMNS]
    out = [tuple(_norm(r[i]) for i in keep) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()], df.columns)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return normalized_rows(rel.fetchall(), rel.columns)


def assert_same_rows(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
