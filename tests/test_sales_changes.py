"""Marts that follow changes against marts computed anew from the files that count."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from retailflow.plans.sales import clean_sales, monthly_by_category, segment_by_category
from retailflow.plans.sales_changes import SalesMarts

from .conftest import spark_rows

SALES = (
    "date string, product_category string, price double, discount double, customer_segment string, marketing_spend double,"
    " units_sold int, _ingest_ts timestamp, _source_file string"
)


def random_file(rng, name, months=(1, 2, 3)):
    """Made-up sales of few kinds, so that files share some, with invalid rows among them."""
    return [
        (
            rng.choice([f"2024-0{rng.choice(months)}-0{rng.randint(1, 3)}", "2024-02-30", None]), rng.choice(["Té/x=1", "B", "", None]),
            rng.choice([1.5, 2.25, -1.0]), rng.choice([None, 0.0, 10.0]), rng.choice(["Regular", None]), rng.choice([None, 3.3]),
            rng.choice([1, 2, 0]), dt.datetime(2024, 5, 1), name,
        )
        for _ in range(60)
    ]


def assert_right(spark, marts, files):
    silver = clean_sales(spark.createDataFrame([r for rows in files.values() for r in rows], SALES))
    assert spark_rows(marts.monthly()) == spark_rows(monthly_by_category(silver))
    assert spark_rows(marts.segment()) == spark_rows(segment_by_category(silver))


def test_any_order_of_changes_gives_the_full_computation(spark, tmp_path):
    rng = random.Random(11)
    marts, files = SalesMarts(spark, str(tmp_path)), {}
    assert marts.monthly().count() == 0
    for step in range(5):
        changed = {name: random_file(rng, name) for name in rng.sample("abcd", 2)}
        marts.deliver(spark.createDataFrame([r for rows in changed.values() for r in rows], SALES))
        files |= changed
        if step % 2:
            gone = rng.choice(sorted(files))
            marts.withdraw(spark.createDataFrame([(gone,), ("never seen",)], "_source_file string"))
            del files[gone]
    assert_right(spark, marts, files)
    marts.deliver(spark.createDataFrame(files[min(files)], SALES))  # the same again
    assert_right(spark, marts, files)
    marts.withdraw(spark.createDataFrame([(f,) for f in files], "_source_file string"))
    assert marts.monthly().count() == marts.segment().count() == 0


def stored_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_untouched_groups_are_not_rewritten(spark, tmp_path):
    marts = SalesMarts(spark, str(tmp_path))
    sale = ("2024-01-01", "A", 1.0, 0.0, "Regular", 1.0, 1, None, "one")
    marts.deliver(spark.createDataFrame([sale, ("2024-02-01", "B", *sale[2:])], SALES))
    before = stored_files(tmp_path / "monthly")
    marts.deliver(spark.createDataFrame([("2024-02-02", "B", *sale[2:8], "two")], SALES))
    after = stored_files(tmp_path / "monthly")
    assert len(before) == len(after) == 2 and len(before & after) == 1


@pytest.mark.parametrize("stopped_in", ["_prepare", "_put_in_place"])
def test_a_stopped_change_is_taken_up_again_and_counts_once(spark, tmp_path, monkeypatch, stopped_in):
    rng = random.Random(12)
    files = {name: random_file(rng, name) for name in "ab"}
    first, second = (spark.createDataFrame(files[name], SALES) for name in "ab")
    SalesMarts(spark, str(tmp_path)).deliver(first)
    put = getattr(SalesMarts, stopped_in)

    def stop_half_way(self, change, target):
        if target == "segment" or stopped_in == "_prepare":
            raise KeyboardInterrupt
        put(self, change, target)

    with monkeypatch.context() as patched:
        patched.setattr(SalesMarts, stopped_in, stop_half_way)
        with pytest.raises(KeyboardInterrupt):
            SalesMarts(spark, str(tmp_path)).deliver(second)
    marts = SalesMarts(spark, str(tmp_path))
    if stopped_in == "_prepare":  # nothing counted yet
        assert_right(spark, marts, {"a": files["a"]})
        marts.deliver(second)
    assert_right(spark, marts, files)
