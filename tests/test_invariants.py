"""Invariants: partitioning and ANSI mode do not change results; totals agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailflow.plans import baskets as B
from retailflow.plans import sales as S
from retailflow.sources.tables import RawTables

from .conftest import data_root, spark_rows


@pytest.fixture(scope="module")
def tables(spark):
    return RawTables(spark, data_root("odd"))


def _with_conf(spark, conf, build):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return spark_rows(build())
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize(
    "build",
    [
        lambda t: S.monthly_by_category(S.clean_sales(t.shop_sales)),
        lambda t: S.sales_quarantine(t.shop_sales),
        lambda t: B.orders_by_dow_hour(B.fact_from(t)),
        lambda t: B.user_order_summary(B.fact_from(t)),
    ],
)
def test_results_do_not_depend_on_partitions_or_ansi(spark, tables, build):
    base = _with_conf(spark, {"spark.sql.shuffle.partitions": "4"}, lambda: build(tables))
    assert _with_conf(spark, {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"}, lambda: build(tables)) == base
    assert _with_conf(spark, {"spark.sql.ansi.enabled": "false"}, lambda: build(tables)) == base


def test_mart_totals_agree(tables):
    silver = S.clean_sales(tables.shop_sales)
    rec = {r["source"]: r for r in S.mart_revenue_reconciliation(silver, S.monthly_by_category(silver), S.segment_by_category(silver)).collect()}
    assert rec["silver"]["units"] == rec["monthly"]["units"] == rec["segment"]["units"]
    for mart in ("monthly", "segment"):
        assert abs(rec[mart]["revenue"] - rec["silver"]["revenue"]) <= 0.01 * rec[mart]["groups"] + 1e-9


def test_orders_per_cell_sum_to_distinct_orders(tables):
    fact = B.fact_from(tables)
    cells = B.orders_by_dow_hour(fact).agg(F.sum("num_orders")).first()[0]
    assert cells == fact.select("order_id").distinct().count()


def test_loss_buckets_add_up(tables):
    loss = B.row_loss_breakdown(tables.grocery_lines_prior, tables.grocery_lines_train, tables.grocery_orders, tables.grocery_products).first()
    lost = loss["duplicate_key"] + loss["missing_order"] + loss["missing_product"] + loss["null_user"]
    assert loss["input_lines"] - lost == loss["surviving_lines"]
    quarantined = B.order_lines_quarantine(tables.grocery_lines_prior, tables.grocery_lines_train, tables.grocery_orders, tables.grocery_products).count()
    assert quarantined == lost


def test_quarantine_and_silver_cover_every_raw_row(tables):
    raw = tables.shop_sales
    assert S.sales_quarantine(raw).count() + S.clean_sales(raw).count() == raw.count()
