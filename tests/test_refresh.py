"""The layered refresh: inventory, reruns and resuming after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile

from retailflow.plans.refresh import layer_inventory, run_refresh

from .conftest import data_root

LOAD = dt.datetime(2024, 6, 1, 3, 0, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _table(spark, warehouse, layer, table):
    inv = {(r["layer"], r["table_name"]) for r in layer_inventory(spark, warehouse).collect()}
    assert (layer, table) in inv
    return sorted(map(tuple, spark.table(f"{layer}.{table}").collect()))


def test_refresh_writes_thirteen_tables_and_rerun_is_equal(spark):
    root = data_root("sf0.001")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(run_refresh(spark, root, warehouse, load_ts=LOAD))
    assert len(first) == 13
    layers = {r[0] for r in first}
    assert layers == {"bronze", "silver", "gold"}
    monthly = _table(spark, warehouse, "gold", "monthly_by_category")
    second = _rows(run_refresh(spark, root, warehouse, load_ts=LOAD))
    assert first == second
    assert monthly == _table(spark, warehouse, "gold", "monthly_by_category")


def test_resume_after_stop_equals_uninterrupted_run(spark):
    root = data_root("odd")
    straight = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    resumed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = _rows(run_refresh(spark, root, straight, load_ts=LOAD))
    partial = _rows(run_refresh(spark, root, resumed, load_ts=LOAD, until="silver_sales"))
    assert {r[0] for r in partial} == {"bronze", "silver"}
    assert _rows(run_refresh(spark, root, resumed, load_ts=LOAD)) == full
