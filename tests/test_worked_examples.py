"""Cleaned tables and marts against rows worked out by hand; all input is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailflow.plans import baskets, bronze, dictionary, sales

from .conftest import data_root

LOADED = dt.datetime(2024, 3, 1)
SALES = [
    ("2024-01-05", "Toys", 10.0, 10.0, "Regular", 100.0, 3),
    ("2024-01-05", "Toys", 10.0, 10.0, "Regular", 100.0, 3),
    ("2024-01-20", "Toys", 20.0, None, "Regular", 50.0, 2),
    ("2024-01-31", "Books", 2.01, 50.0, "Premium", None, 1),
    ("2024-02-01", "Books", 5.0, 120.0, None, 10.0, 4),
    ("2024-02-02", "Toys", 0.0, 0.0, "Regular", 1.0, 5),
    ("2024-02-03", "Toys", 9.0, 0.0, "Regular", 1.0, -1),
    (None, "Toys", 9.0, 0.0, "Regular", 1.0, 1),
    ("2024-02-04", None, 9.0, 0.0, "Regular", 1.0, 1),
    ("2024-02-30", "Toys", 9.0, 0.0, "Regular", 1.0, 1),
]
SALES_SCHEMA = (
    "date string, product_category string, price double, discount double, customer_segment string,"
    " marketing_spend double, units_sold int, _ingest_ts timestamp, _source_file string"
)


def raw_sales(spark, rows):
    return spark.createDataFrame([(*r, LOADED, "a.csv") for r in rows], SALES_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaned_sales_and_their_marts(spark):
    raw = raw_sales(spark, SALES)
    silver = sales.clean_sales(raw)
    assert rows_of(silver.select("total_revenue")) == [(-4.0,), (1.01,), (27.0,), (None,)]
    assert rows_of(sales.compare_layers(raw, silver)) == [("sales", 10, 4, 6, 60.0)]
    assert rows_of(sales.monthly_by_category(silver)) == [
        (2024, 1, "Books", 1.01, 1, 2.01, 50.0, None, 1.01),
        (2024, 1, "Toys", 27.0, 5, 15.0, 10.0, 150.0, 5.4),
        (2024, 2, "Books", -4.0, 4, 5.0, 120.0, 10.0, -1.0),
    ]
    assert rows_of(sales.segment_by_category(silver)) == [
        ("Premium", "Books", 1.01, 1, 1, 50.0, 1.01),
        ("Regular", "Toys", 27.0, 5, 2, 10.0, 13.5),
        (None, "Books", -4.0, 4, 1, 120.0, -4.0),
    ]


@pytest.fixture(scope="module")
def grocery(spark):
    line = "order_id long, product_id long, add_to_cart_order int, reordered int"
    prior = [(1, 100, 1, 0), (1, 200, 2, 0), (3, 300, 1, 0), (3, 100, 2, 0), (4, 100, 1, 0), (99, 100, 1, 0), (1, 999, 3, 0)]
    orders = [
        (1, 7, "prior", 1, 0, 9, None), (2, 7, "train", 2, 0, 9, 7.0), (3, 8, "prior", 1, 7, 23, None),
        (4, None, "prior", 1, 1, 10, None), (5, 9, "prior", 1, 2, 8, None),
    ]
    order = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double"
    products = [(100, "Apple, red", 10, 1), (200, "Milk", 20, 2), (300, "Mystery", 99, 9)]
    return {
        "prior": spark.createDataFrame(prior, line),
        "train": spark.createDataFrame([(2, 100, 1, 1), (2, 200, 2, 1), (1, 100, 5, 1)], line).select(
            "product_id", "order_id", "reordered", "add_to_cart_order"
        ),
        "orders": spark.createDataFrame(orders, order),
        "products": spark.createDataFrame(products, "product_id long, product_name string, aisle_id long, department_id long"),
        "aisles": spark.createDataFrame([(10, "fruit"), (20, "milk")], "aisle_id long, aisle string"),
        "departments": spark.createDataFrame([(1, "produce"), (2, "dairy")], "department_id long, department string"),
    }


def test_order_lines_and_their_marts(spark, grocery):
    fact = baskets.enrich_order_lines(**grocery)
    assert rows_of(fact.select("order_id", "product_id")) == [(1, 100), (1, 200), (2, 100), (2, 200), (3, 100), (3, 300)]
    top = [
        (100, "Apple, red", "produce", "fruit", 3, 1, 2, 33.33),
        (200, "Milk", "dairy", "milk", 2, 1, 1, 50.0),
        (300, "Mystery", None, None, 1, 0, 1, 0.0),
    ]
    assert rows_of(baskets.top_products(fact)) == top
    assert rows_of(baskets.orders_by_dow_hour(fact)) == [(0, "Sunday", 9, 2, 1), (7, None, 23, 1, 0)]
    assert rows_of(baskets.orders_by_dow_hour_all_lines(fact)) == [(0, "Sunday", 9, 2, 2), (7, None, 23, 1, 1)]
    lost = baskets.row_loss_breakdown(*[grocery[t] for t in ("prior", "train", "orders", "products")])
    reasons = ["duplicate_key", "missing_order", "missing_product", "null_user"]
    assert lost.select(*reasons).collect() == [(1, 1, 1, 1)]


def test_products_are_counted_before_they_are_named(spark, grocery):
    """Repeated dimension keys multiply the totals as they multiply the lines."""
    twice = grocery | {"products": grocery["products"].union(grocery["products"].filter("product_id = 100"))}
    lines = baskets.ordered_lines(twice["prior"], twice["train"], twice["orders"])
    got = baskets.top_products_from_lines(lines, twice["products"], twice["aisles"], twice["departments"])
    assert rows_of(got) == rows_of(baskets.top_products(baskets.enrich_order_lines(**twice)))
    assert got.first()["times_ordered"] == 6


def test_repaired_dates_are_loaded_once(spark):
    book = ("Books", 5.0, 0.0, None, 1.0, 2)
    rows = [
        ("2024-01-05", *book), ("5/1/2024", *book),  # in the cleaned table already
        (" 31/01/2024 ", *book), ("2024/1/31", *book),  # the same sale twice
        ("31/02/2024", *book), ("soon", *book), (None, *book), ("1/2/2024", "Books", None, 0.0, None, 1.0, 2),
    ]
    raw = raw_sales(spark, rows)
    silver = sales.clean_sales(raw)
    loaded, remaining = sales.repair_quarantine(sales.sales_quarantine(raw), silver)
    assert loaded.columns == silver.columns
    assert rows_of(loaded.select("date", "total_revenue")) == [(dt.date(2024, 1, 31), 10.0)]
    assert rows_of(remaining.select("date", "reason")) == sorted(
        [("5/1/2024", "duplicate"), ("2024/1/31", "duplicate"), ("31/02/2024", "bad_date"), ("soon", "bad_date"),
         (None, "bad_date"), ("1/2/2024", "null_price")], key=repr,
    )


def test_columns_of_files_without_records_are_reported(spark):
    landing = spark.createDataFrame([("raw/products.csv", 1, "product_id,product_name")], "file_path string, line_no long, line string")
    target = bronze.L.target_of(F.lit("raw/products.csv"))
    assert spark.range(1).select(target).first()[0] == "products"
    assert rows_of(bronze.cast_failures(landing)) == [("products", "product_id", "bigint", 0, 0)]


def test_dictionary_describes_every_published_column(spark):
    got = dictionary.catalog_data_dictionary_job(spark, data_root("odd")).collect()
    for layer, table in dictionary.PUBLISHED:
        df = spark.table(f"{layer}.{table}")
        mine = sorted((r for r in got if (r["layer"], r["table_name"]) == (layer, table)), key=lambda r: r["position"])
        assert [(r["column_name"], r["data_type"]) for r in mine] == df.dtypes
        assert {r["rows"] for r in mine} == {df.count()}
        assert mine[1]["nulls"] == df.filter(df[1].isNull()).count()
