"""CSV files with line breaks in quotes, cut at every possible place, against Python's csv module."""

import csv
import random

import pytest

from retailflow.sources.quoted_csv import csv_records, read_multiline_csv

SCHEMA = "name string, size int, note string"


def random_rows(rng, n):
    texts = ["plain", "a\nb", "\n\n", 'say "hi"', '"', '""\n"', "x,y", " outer ", "é\r\n日本", "", None, "long " * 30 + "\n" + "tail " * 20]
    return [(rng.choice(texts), rng.choice([None, 0, -5, 123456]), rng.choice(texts)) for _ in range(n)]


def write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator="\n")
        out.writerow(["name", "size\nin cm", "note"])
        out.writerows([["" if v is None else v for v in row] for row in rows])


def expected(path):
    """The file's records by the csv module; empty fields are null."""
    with open(path, newline="", encoding="utf-8") as file:
        rows = list(csv.reader(file))[1:]
    return sorted([(a or None, int(n) if n else None, b or None) for a, n, b in rows], key=str)


@pytest.mark.parametrize("block", [40, 1000, 1 << 20])
def test_equals_the_csv_module_wherever_files_are_cut(spark, tmp_path, block):
    rng = random.Random(block)
    for i in range(2):
        write(tmp_path / f"file {i}.csv", random_rows(rng, 200))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = read_multiline_csv(spark, str(tmp_path), SCHEMA)
        if block < 1 << 20:
            assert csv_records(spark, str(tmp_path)).select("file").distinct().count() == 2
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        rows = sorted(map(tuple, found.collect()), key=str)
    finally:
        for name in ("files.maxPartitionBytes", "files.openCostInBytes", "execution.arrow.maxRecordsPerBatch"):
            spark.conf.unset(f"spark.sql.{name}")
    assert rows == sorted(expected(tmp_path / "file 0.csv") + expected(tmp_path / "file 1.csv"), key=str)


def test_header_only_and_a_quote_left_open(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,size,note\n")
    assert read_multiline_csv(spark, str(tmp_path / "a.csv"), SCHEMA).count() == 0
    (tmp_path / "b.csv").write_text('name,size,note\r\nx,1,y\r\n\r\nz,2,"never closed\nmore\n')
    found = [tuple(r) for r in read_multiline_csv(spark, str(tmp_path / "b.csv"), SCHEMA).collect()]
    assert ("x", 1, "y") in found and len(found) == 2
