"""Landed lines that don't fit their header, and descriptions of published marts."""

import csv

from retailflow.plans.dictionary import mart_publish_report_job
from retailflow.sources.landing import malformed_lines
from retailflow.sources.tables import MART_DESCRIPTIONS

from .conftest import data_root


def test_each_line_has_its_first_fault(spark):
    lines = ["a;b;c", "1;2;3", "1;2", "1;2;3;4", "", '1;"x;y', '1;"x;y";3\r', '1;5"x;3', '"a""b";"";3', '1;"say ""hi"";2', '"a"b;2;3', "1;2;"]
    rows = [("f.csv", i, line) for i, line in enumerate(lines, 1)] * 2
    rows += [("g.csv", 1, "x,X"), ("g.csv", 2, "1"), ("h.csv", 1, "only\r"), ("h.csv", 2, ""), ("h.csv", 3, ",")]
    found = malformed_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string")).orderBy("file_path", "line_no").collect()
    assert [tuple(r)[:5] for r in found] == [
        ("f.csv", 3, "short", 2, 3), ("f.csv", 4, "long", 4, 3), ("f.csv", 5, "short", 1, 3), ("f.csv", 6, "open_quote", None, 3),
        ("f.csv", 10, "open_quote", None, 3), ("g.csv", 1, "bad_header", 2, 2), ("g.csv", 2, "short", 1, 2), ("h.csv", 3, "long", 2, 1),
    ]


def test_field_counts_of_the_sample_files_equal_the_csv_module(spark):
    landing = spark.read.parquet(f"{data_root('sf0.001')}/landing_files.parquet")
    files = {}
    for r in landing.collect():
        files.setdefault(r["file_path"], {})[r["line_no"]] = r["line"].removesuffix("\r")
    expected = {}
    for path, lines in files.items():
        delimiter = ";" if lines[1].count(";") > lines[1].count(",") else ","
        sizes = {no: len(next(csv.reader([line], delimiter=delimiter), [""]) or [""]) for no, line in lines.items()}
        expected |= {(path, no): n for no, n in sizes.items() if n != sizes[1]}
    assert {(r["file_path"], r["line_no"]): r["fields"] for r in malformed_lines(landing).collect()} == expected


def test_published_marts_carry_their_description(spark):
    for _ in range(2):  # publishing again leaves one table with one description
        found = {r["table_name"]: (r["description"], r["rows"]) for r in mart_publish_report_job(spark, data_root("sf0.001")).collect()}
    assert {t: d for t, (d, _) in found.items()} == MART_DESCRIPTIONS and found["top_products"][1] == 20
