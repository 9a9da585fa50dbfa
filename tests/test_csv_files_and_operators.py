"""CSV files on storage and the generic operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailflow.functions.scalar import lookup, parse_date
from retailflow.operators import relational as R
from retailflow.plans.bronze import table_truncation_check
from retailflow.sources import csv_files as C
from retailflow.sources.lake import Lakehouse, publish_mart


@pytest.fixture()
def landed(tmp_path):
    # made-up landed files for the test: two delimiters, a byte-order mark,
    # punctuated headers, quoted delimiters and a doubled quote
    root = tmp_path / "landing"
    (root / "ecommerce").mkdir(parents=True)
    (root / "supermarket").mkdir()
    (root / "ecommerce" / "sales.csv").write_text(
        "﻿Date,Product Category,Price,Marketing Spend ($)\n"
        '2024-01-05,"Toys, games",10.5,3\n'
        '2024-01-06,"He said ""hi""",2,\n',
        encoding="utf-8",
    )
    (root / "supermarket" / "aisles.csv").write_text("Aisle ID;Aisle\n1;fruit\n2;\"milk;cream\"\n", encoding="utf-8")
    return root


def test_detect_delimiters_per_file(spark, landed):
    got = {r["file_path"].rsplit("/", 1)[-1]: (r["semicolons"], r["commas"], r["delimiter"]) for r in C.detect_delimiters(spark, str(landed) + "/*/*.csv").collect()}
    assert got == {"sales.csv": (0, 3, ","), "aisles.csv": (1, 0, ";")}


def test_read_csv_normalizes_and_unquotes(spark, landed):
    sales = C.read_csv(spark, str(landed / "ecommerce" / "sales.csv"))
    assert sales.columns == ["date", "product_category", "price", "marketing_spend", "_source_file"]
    rows = sorted((r["product_category"], r["price"]) for r in sales.collect())
    assert rows == [('He said "hi"', 2.0), ("Toys, games", 10.5)]
    aisles = C.read_csv(spark, str(landed / "supermarket" / "aisles.csv"))
    assert sorted((r["aisle_id"], r["aisle"]) for r in aisles.collect()) == [(1, "fruit"), (2, "milk;cream")]


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError, match="a b"):
        C.normalize_columns(df)
    assert C.normalize_name("  Año Fiscal ") == "año_fiscal"
    assert C.normalize_name("__Order--ID__") == "order_id"
    assert C.normalize_name("UnitsSold") == "unitssold"


def test_manifest_and_ingest_many(spark, landed, tmp_path):
    man = {r["file_path"].rsplit("/", 1)[-1]: r["bytes"] for r in C.file_manifest(spark, str(landed)).collect()}
    assert man["aisles.csv"] == (landed / "supermarket" / "aisles.csv").stat().st_size
    lake = Lakehouse(spark, root=str(tmp_path / "lake"))
    ts = dt.datetime(2024, 6, 1)
    summary = {r["table"]: (r["rows"], r["columns"]) for r in C.ingest_many(
        spark, str(landed), {"ecommerce/sales.csv": "sales", "supermarket/aisles.csv": "aisles"}, lake, ts=ts
    ).collect()}
    assert summary == {"sales": (2, 6), "aisles": (2, 4), None: (4, None)}
    bronze = lake.read("bronze", "sales")
    assert bronze.columns[-2:] == ["_ingest_ts", "_source_file"]
    check = table_truncation_check(bronze, limit=2).collect()
    assert [(r["data_rows"], r["truncated"]) for r in check] == [(2, True)]


def test_generic_operators(spark, tmp_path):
    lines = spark.createDataFrame([(1, 10, 3), (1, 11, 1), (2, 10, 2), (3, 99, 1)], "order_id int, product_id int, pos int")
    products = spark.createDataFrame([(10, "apple"), (11, "milk")], "product_id int, name string")
    joined = R.enrich(lines, [(products, "product_id", "left")])
    assert joined.filter(F.col("name").isNull()).count() == 1
    firsts = R.dedup_by_key(lines, ["order_id"], [F.col("pos")]).orderBy("order_id").collect()
    assert [(r["order_id"], r["product_id"]) for r in firsts] == [(1, 11), (2, 10), (3, 99)]
    top = R.top_k(lines, [F.col("pos").desc(), F.col("order_id")], 2).collect()
    assert [(r["order_id"], r["pos"]) for r in top] == [(1, 3), (2, 2)]
    counts = {r["table_name"]: r["rows"] for r in R.row_counts({"lines": lines, "products": products}).collect()}
    assert counts == {"lines": 4, "products": 2}
    dates = spark.createDataFrame([("05/01/2024",), ("2024-01-05",), ("junk",)], "d string")
    parsed = [r[0] for r in dates.select(parse_date("d", ["dd/MM/yyyy", "yyyy-MM-dd"])).collect()]
    assert parsed == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None]
    names = [r[0] for r in spark.range(3).select(lookup(F.col("id").cast("int"), {0: "Sunday", 1: "Monday"})).collect()]
    assert names == ["Sunday", "Monday", None]
    lake = Lakehouse(spark, root=str(tmp_path / "lake"))
    info = publish_mart(lake, lines, "lines_mart", "made-up mart", ts=dt.datetime(2024, 1, 1))
    assert info["rows"] == 4 and lake.read("gold", "lines_mart").columns[-1] == "_gold_ts"


def test_dense_index_numbers_distinct_values_in_order(spark):
    df = spark.createDataFrame([(v,) for v in [50, 7, 7, 9_000_000_000, -3, 50, 12]], "v bigint").repartition(3)
    got = sorted((r["v"], r["index"]) for r in R.dense_index(df, "v").collect())
    assert got == [(-3, 0), (7, 1), (12, 2), (50, 3), (9_000_000_000, 4)]


def test_read_csv_combines_files_of_different_delimiters(spark, landed):
    both = C.read_csv(spark, [str(landed / "ecommerce" / "sales.csv"), str(landed / "supermarket" / "aisles.csv")])
    assert set(both.columns) == {"date", "product_category", "price", "marketing_spend", "aisle_id", "aisle", "_source_file"}
    assert both.count() == 4
    assert both.filter("aisle IS NOT NULL").count() == 2 and both.filter("price IS NOT NULL").count() == 2
