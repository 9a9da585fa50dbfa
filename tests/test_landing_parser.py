"""The landed-CSV parser against Python's csv module, on made-up awkward files."""

from __future__ import annotations

import csv
import unicodedata

import pytest
from pyspark.sql import functions as F

from retailflow.plans import bronze
from retailflow.sources import landing as L

# Made-up landed files for the test: a byte-order mark, padded and punctuated
# headers, quoted delimiters and doubled quotes, carriage returns, short and
# long records, repeated lines, decimal commas, a header-only file and a file
# whose names collide.
FILES = {
    "landing/d1/ecommerce/sales.csv": [
        '﻿  Date ,Product Category,"Price",Discount,Customer Segment,Marketing Spend ($),Units_Sold\r',
        '2024-01-05,"Toys, games",10.00,10,Regular,100.0,3\r',
        '2024-01-05,"Toys, games",10.00,10,Regular,100.0,3\r',
        '2024-01-06,"He said ""hi""",5,,Premium,,2',
        "2024-01-07,Books",
        "2024-01-08,Books,1,2,Regular,3,4,extra,fields",
        ",,,,,,",
    ],
    "landing/d1/supermarket/aisles.csv": ["Aisle ID;Aisle", "1;fruit; and veg", '2;"milk;cream"', "3;7,5"],
    "landing/d1/ecommerce/sales_empty.csv": ["Date,Product Category,Price,Discount,Customer Segment,Marketing Spend ($),Units_Sold"],
    "landing/d1/supermarket/products.csv": ["a b;a-b;%"],
    "landing/d1/other/readme.csv": ["x,y", "1,2"],
}


def expected_name(text: str) -> str:
    out, junk = [], False
    for ch in text.strip(" ").lower():
        keep = ch == "_" or unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd"
        if keep:
            out.append(ch)
        elif not junk:
            out.append("_")
        junk = not keep
    return "".join(out).strip("_")


def python_fields(line: str, delimiter: str) -> list[str]:
    return next(csv.reader([line.rstrip("\r")], delimiter=delimiter))


@pytest.fixture(scope="module")
def landing(spark):
    rows = [(path, i + 1, line) for path, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_delimiters(landing):
    got = {r["file_path"]: (r["semicolons"], r["commas"], r["delimiter"]) for r in L.delimiters(landing).collect()}
    for path, lines in FILES.items():
        semi, comma = lines[0].count(";"), lines[0].count(",")
        assert got[path] == (semi, comma, ";" if semi > comma else ",")


def test_header_report_matches_csv_module(landing):
    got = {(r["file_path"], r["position"]): r for r in L.header_report(landing).collect()}
    for path, lines in FILES.items():
        d = ";" if lines[0].count(";") > lines[0].count(",") else ","
        fields = python_fields(lines[0], d)
        names = [expected_name(f) for f in fields]
        for i, (f, n) in enumerate(zip(fields, names), start=1):
            r = got[(path, i)]
            assert r["original"] == f
            assert r["normalized"] == n
            assert r["empty"] == (n == "")
            assert r["collides"] == (n != "" and names.count(n) > 1)
    assert got[("landing/d1/ecommerce/sales.csv", 1)]["normalized"] == "date"
    assert got[("landing/d1/ecommerce/sales.csv", 6)]["normalized"] == "marketing_spend"


def test_records_match_csv_module(landing):
    recs = {(r["file_path"], r["line_no"]): list(r["values"]) for r in L.records(landing).collect()}
    for path, lines in FILES.items():
        d = ";" if lines[0].count(";") > lines[0].count(",") else ","
        names = [expected_name(f) for f in python_fields(lines[0], d)]
        valid = "" not in names and len(set(names)) == len(names)
        for i, line in enumerate(lines[1:], start=2):
            if not valid:
                assert (path, i) not in recs
                continue
            fields = python_fields(line, d)[: len(names)]
            fields += [None] * (len(names) - len(fields))
            assert recs[(path, i)] == [f if f != "" else None for f in fields]


def test_ingest_all_summary_and_tables(spark, landing, tmp_path):
    from retailflow.sources.lake import Lakehouse

    lake = Lakehouse(spark, root=str(tmp_path))
    summary = {r["table"]: (r["files"], r["rows"], r["columns"]) for r in bronze.ingest_all(landing, lake).collect()}
    assert summary["sales"] == (2, 6, 9)
    assert summary["aisles"] == (1, 3, 4)
    assert "products" not in summary
    assert summary[None] == (3, 9, None)
    sales = lake.read("bronze", "sales")
    assert sales.columns[:7] == ["date", "product_category", "price", "discount", "customer_segment", "marketing_spend", "units_sold"]
    assert dict(sales.dtypes)["price"] == "double"
    aisles = {r["aisle_id"]: r["aisle"] for r in lake.read("bronze", "aisles").collect()}
    assert aisles == {1: "fruit", 2: "milk;cream", 3: "7,5"}


def test_cast_failures_count_decimal_commas(landing):
    got = {(r["table"], r["column"]): (r["present"], r["failed"]) for r in bronze.cast_failures(landing).collect()}
    assert got[("sales", "price")] == (4, 0)
    assert got[("sales", "date")] == (5, 0)
    assert got[("sales", "units_sold")] == (4, 0)


def test_manifest_and_truncation(landing):
    man = {r["file_path"]: (r["bytes"], r["lines"]) for r in L.manifest(landing).collect()}
    for path, lines in FILES.items():
        assert man[path] == (sum(len(x.encode()) + 1 for x in lines), len(lines))
    trunc = {r["file_path"]: (r["data_rows"], r["truncated"]) for r in L.truncation_check(landing, limit=3).collect()}
    assert trunc["landing/d1/supermarket/aisles.csv"] == (3, True)
    assert trunc["landing/d1/ecommerce/sales_empty.csv"] == (0, False)


def test_invalid_headers_are_reported_with_their_text(landing):
    (problem,) = bronze.invalid_headers(landing).collect()
    assert "a b" in problem["message"] and problem["file_path"].endswith("products.csv")


def test_schema_drift_against_base_file(spark):
    # made-up drops: the base sales file, a later one with a renamed and an extra
    # column, and train lines listing the prior columns in another order
    rows = [
        ("landing/d1/ecommerce/sales.csv", 1, "Date,Price,Units_Sold"),
        ("landing/d2/ecommerce/sales.csv", 1, "Price,DATE,Units,Note"),
        ("landing/d1/supermarket/order_products__prior.csv", 1, "order_id;product_id;reordered"),
        ("landing/d1/supermarket/order_products__train.csv", 1, "product_id;order_id;reordered"),
        ("landing/d3/ecommerce/sales.csv", 1, "Date,Price,Units_Sold"),
    ]
    landing = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = {(r["file_path"].split("/")[1], r["family"], r["column"]): (r["status"], r["position"], r["base_position"]) for r in L.schema_drift(landing).collect()}
    assert got == {
        ("d2", "sales", "date"): ("moved", 2, 1),
        ("d2", "sales", "price"): ("moved", 1, 2),
        ("d2", "sales", "units_sold"): ("missing", None, 3),
        ("d2", "sales", "units"): ("extra", 3, None),
        ("d2", "sales", "note"): ("extra", 4, None),
        ("d1", "order_lines", "product_id"): ("moved", 1, 2),
        ("d1", "order_lines", "order_id"): ("moved", 2, 1),
    }


def test_each_file_is_ingested_under_its_exact_path(spark, landing, tmp_path):
    from retailflow.sources.lake import Lakehouse

    lake = Lakehouse(spark, root=str(tmp_path))
    report = {r["file_path"]: (r["data_rows"], r["columns"]) for r in bronze.ingest_files(landing, lake).collect()}
    assert report == {
        path: (len(lines) - 1, len(python_fields(lines[0], ";" if "aisles" in path else ",")) + 2)
        for path, lines in FILES.items() if not path.endswith("products.csv")
    }
    assert [tuple(r)[:2] for r in bronze.landed_file(lake, "landing/d1/other/readme.csv").collect()] == [(1, 2)]
    # made-up files whose paths differ in one sign, and one that lands again with other columns
    again = spark.createDataFrame(
        [("a-b.csv", 1, "x"), ("a-b.csv", 2, "1"), ("a_b.csv", 1, "x"), ("a_b.csv", 2, "no"), ("landing/d1/other/readme.csv", 1, "z")],
        "file_path string, line_no bigint, line string",
    )
    bronze.ingest_files(again, lake)
    assert [r["x"] for r in bronze.landed_file(lake, "a-b.csv").collect()] == [1]
    assert [r["x"] for r in bronze.landed_file(lake, "a_b.csv").collect()] == ["no"]
    replaced = bronze.landed_file(lake, "landing/d1/other/readme.csv")
    assert replaced.columns[0] == "z" and replaced.count() == 0
    assert bronze.landed_file(lake, "landing/d1/supermarket/aisles.csv").count() == 3


def test_stray_quotes_are_read_as_the_csv_module_does(spark):
    # made-up lines with quotes in unusual places
    lines = ['1,5" pipe,7', '"a"b,c', '"a""b",""', '"open,1', ',"",', '""x,"y"', 'a""b,"c,""d"" e",', '""""', ",", "a"]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in rows.select("i", L.split_fields(F.col("line"), F.lit(",")).alias("f")).collect()}
    assert got == {i: python_fields(line, ",") for i, line in enumerate(lines)}
