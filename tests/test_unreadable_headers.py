"""Landed files with colliding or empty column names are reported, not lost in silence."""

import logging

import pytest

from retailflow.plans.bronze import ingest_all
from retailflow.plans.refresh import Refresh
from retailflow.sources.lake import Lakehouse
from retailflow.sources.landing import schema_drift

LINES = "file_path string, line_no long, line string"
FILES = {
    "a/aisles.csv": ["aisle_id;aisle", "1;soups"],
    "b/aisles.csv": ["aisle id;Aisle_ID", "2;teas"],
    "c/departments.csv": ["department_id,", "1,food"],
}


def landed(spark):
    return spark.createDataFrame([(f, i, line) for f, lines in FILES.items() for i, line in enumerate(lines, 1)], LINES)


def test_ingestion_lists_them(spark, tmp_path):
    lake = Lakehouse(spark, root=str(tmp_path))
    summary = [tuple(r) for r in ingest_all(landed(spark), lake).collect()]
    assert summary == [("aisles", 1, 1, 4), (None, 1, 1, None)]
    errors = {r["file_path"]: r["message"] for r in lake.read("bronze", "_ingest_errors").collect()}
    assert set(errors) == {"b/aisles.csv", "c/departments.csv"} and "Aisle_ID" in errors["b/aisles.csv"]


def test_the_refresh_names_them_or_stops(spark, tmp_path, caplog):
    refresh = Refresh(landed(spark), str(tmp_path), namespace_prefix="headers_")
    with pytest.raises(ValueError, match="c/departments.csv"):
        refresh.run("bronze", strict=True)
    assert not list(tmp_path.iterdir())
    with caplog.at_level(logging.WARNING):
        refresh.run("bronze")
    assert "left out b/aisles.csv" in caplog.text


def test_a_repeated_name_gives_one_row_of_drift(spark):
    found = sorted(map(tuple, schema_drift(landed(spark)).select("file_path", "column", "status", "position").collect()))
    assert found == [("b/aisles.csv", "aisle", "missing", None)]
