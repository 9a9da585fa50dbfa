"""Products that reach the most orders, and customers erased from stored tables."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retailflow.plans import erasure
from retailflow.plans.baskets import fact_from, orders_by_dow_hour, top_products
from retailflow.plans.coverage import order_coverage, product_order_coverage_job
from retailflow.plans.erasure import erase_customers, store_grocery_tables
from retailflow.sources.lake import Lakehouse
from retailflow.sources.tables import RawTables

from .conftest import data_root, spark_rows


def greedy(lines, picks):
    """The same picks by counting all products again each time."""
    orders, out, covered = {}, [], 0
    for order, product in lines:
        if order is not None:
            orders.setdefault(order, set()).add(product)
    left = list(orders.values())
    for rank in range(1, picks + 1):
        counts = {}
        for items in left:
            for product in items - {None}:
                counts[product] = counts.get(product, 0) + 1
        if not counts:
            break
        product = min(counts, key=lambda p: (-counts[p], p))
        covered += counts[product]
        left = [items for items in left if product not in items]
        out.append((rank, product, counts[product], covered, 100 * covered / len(orders)))
    return out


def test_picks_equal_a_full_recount(spark):
    rng = random.Random(3)
    lines = [(rng.choice([None, *range(60)]), rng.choice([None, 1, 1, 1, *range(25)])) for _ in range(300)] + [(99, None)]
    df = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    assert [tuple(r) for r in order_coverage(df, 6).collect()] == greedy(lines, 6)
    everything = [tuple(r) for r in order_coverage(df, 99).collect()]
    assert everything == greedy(lines, 99) and len(everything) < 25
    assert order_coverage(df.limit(0)).count() == 0


def test_picks_over_the_raw_tables(spark):
    tables = RawTables(spark, data_root("odd"))
    lines = [tuple(r) for t in (tables.grocery_lines_prior, tables.grocery_lines_train) for r in t.select("order_id", "product_id").collect()]
    assert [tuple(r) for r in product_order_coverage_job(spark, data_root("odd")).collect()] == greedy(lines, 20)


def test_erased_customers_leave_no_row_behind(spark, tmp_path):
    raw = RawTables(spark, data_root("odd"))
    gone = {r[0] for r in raw.grocery_orders.filter("user_id % 5 = 0").select("order_id").collect()}
    assert gone
    lake = Lakehouse(spark, root=str(tmp_path))
    store_grocery_tables(lake, raw.grocery())
    customers = raw.grocery_orders.filter("user_id % 5 = 0").select("user_id")
    report = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in erase_customers(lake, customers).collect()}

    class Left(RawTables):
        def __getattr__(self, name):
            rows = super().__getattr__(name)
            return rows.filter(F.col("order_id").isNull() | ~F.col("order_id").isin(*gone)) if "order_id" in rows.columns else rows

    left = Left(spark, raw.root)
    fact = fact_from(left)
    expected = {
        ("bronze", "orders"): left.grocery_orders, ("bronze", "order_lines_prior"): left.grocery_lines_prior,
        ("bronze", "order_lines_train"): left.grocery_lines_train, ("silver", "order_lines"): fact,
        ("gold", "top_products"): top_products(fact), ("gold", "orders_by_dow_hour"): orders_by_dow_hour(fact),
    }
    for (layer, table), rows in expected.items():
        stored = lake.read(layer, table)
        assert spark_rows(stored.select([c for c in stored.columns if c != "_gold_ts"])) == spark_rows(rows), table
        assert report[table][1] == stored.count() == spark.table(f"{layer}.{table}").count()
    assert report["orders"][0] == raw.grocery_orders.count() > report["orders"][1]
    files = [os.path.join(folder, f) for folder, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    found = [set(pq.read_table(f, columns=["order_id"])["order_id"].to_pylist()) for f in files if "order_id" in pq.read_schema(f).names]
    assert found and not gone.intersection(*[set().union(*found)])
    again = erase_customers(lake, customers).collect()
    assert all(r["rows_before"] == r["rows_after"] == report[r["table_name"]][1] for r in again)


def test_a_stopped_erasure_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    """A failure after the lines are rewritten, made up for the test."""
    lake = Lakehouse(spark, root=str(tmp_path))
    store_grocery_tables(lake, RawTables(spark, data_root("odd")).grocery())
    customers = lake.read("bronze", "orders").filter("user_id % 5 = 0").select("user_id")
    whole = lake.publish

    def stop_at_orders(rows, layer, table):
        if table == "orders":
            raise RuntimeError("stopped")
        return whole(rows, layer, table)

    monkeypatch.setattr(lake, "publish", stop_at_orders)
    try:
        erase_customers(lake, customers)
    except RuntimeError:
        monkeypatch.setattr(lake, "publish", whole)
    erase_customers(lake, customers)
    assert lake.read("bronze", "orders").filter("user_id % 5 = 0").isEmpty()
    assert all(lake.versions(*t).count() == 1 for t in [("bronze", "orders"), ("silver", "order_lines"), ("gold", "top_products")])


def test_tables_are_not_shuffled_to_erase_a_few_orders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "MARTS", {})
    lake = Lakehouse(spark, root=str(tmp_path))
    for layer, table in erasure.BY_ORDER:
        lake.publish(spark.range(1, 7).select(F.col("id").alias("order_id"), (F.col("id") % 3).alias("user_id")), layer, table)
    plans, publish = [], lake.publish
    monkeypatch.setattr(lake, "publish", lambda rows, *to: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or publish(rows, *to))
    report = erase_customers(lake, spark.createDataFrame([(0,)], "user_id long")).collect()
    assert [(r["rows_before"], r["rows_after"]) for r in report] == [(6, 4)] * 4
    assert len(plans) == 4 and all("strategy=broadcast" in p for p in plans)
