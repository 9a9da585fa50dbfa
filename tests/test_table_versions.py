"""Versions of a stored table: listing, reading and removing them."""

import datetime as dt
import os

import pytest

from retailflow.operators.relational import preview
from retailflow.sources.lake import Lakehouse


def test_old_versions_are_read_and_removed_while_the_current_one_is_in_use(spark, tmp_path):
    lake = Lakehouse(spark, root=str(tmp_path))
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5)]
    for i, day in enumerate(days, 1):
        lake.overwrite(spark.range(i), "silver", "t", written_at=day)
    reader = lake.read("silver", "t")  # planned before the removal, run after it
    listed = lake.versions("silver", "t").orderBy("version").collect()
    assert [(r["version"], r["written_at"]) for r in listed] == list(enumerate(days, 1))
    assert [lake.read("silver", "t", v).count() for v in (1, 2, 3)] == [1, 2, 3]
    assert lake.remove_versions("silver", "t", dt.timedelta(days=30)) == []
    assert [r["version"] for r in lake.versions("silver", "t").orderBy("version").collect()] == [2, 3]
    assert not os.path.exists(listed[0]["path"].removeprefix("file:")) and reader.count() == lake.read("silver", "t").count() == 3
    with pytest.raises(ValueError, match="no version 1"):
        lake.read("silver", "t", 1)


def test_files_of_other_runs_are_named_and_left_alone(spark, tmp_path):
    for i, day in enumerate([dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)], 1):
        Lakehouse(spark, root=str(tmp_path)).overwrite(spark.range(i), "silver", "t", written_at=day)
    other = Lakehouse(spark, root=str(tmp_path))
    (left,) = other.remove_versions("silver", "t", dt.timedelta(0))
    assert os.path.exists(left) and [r["version"] for r in other.versions("silver", "t").collect()] == [2]
    assert other.remove_versions("silver", "never_written", dt.timedelta(0)) == []


def test_preview_shows_the_first_rows_in_order(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "n long")
    assert [r["n"] for r in preview(df, 2, [df["n"]]).collect()] == [1, 2]
    assert preview(df, 9).count() == 3 and preview(df.limit(0)).count() == 0
