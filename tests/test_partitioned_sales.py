"""The month-partitioned cleaned sales table: dynamic overwrite and pruned reads."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from retailflow.plans import sales as S
from retailflow.sources.lake import Lakehouse
from retailflow.sources.tables import SHOP_SALES, read_raw

from .conftest import data_root


def test_overwrite_replaces_only_present_months_and_reads_prune(spark, tmp_path):
    lake = Lakehouse(spark, root=str(tmp_path))
    silver = S.clean_sales(read_raw(spark, data_root("sf0.001"), SHOP_SALES)).cache()
    months = sorted((r["year"], r["month"]) for r in silver.select("year", "month").distinct().collect())
    first, rest = months[0], months[1:]
    lake.overwrite(silver, "silver", "sales_by_month", partition_by=["year", "month"], dynamic_partitions=True)
    only_first = silver.filter((F.col("year") == first[0]) & (F.col("month") == first[1])).limit(3)
    lake.overwrite(only_first, "silver", "sales_by_month", partition_by=["year", "month"], dynamic_partitions=True)
    after = {(r["year"], r["month"]): r["rows"] for r in S.partition_report(lake.read("silver", "sales_by_month")).collect()}
    assert after[first] == 3
    expected = {(r["year"], r["month"]): r["count"] for r in silver.groupBy("year", "month").count().collect()}
    for m in rest:
        assert after[m] == expected[m]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        S.read_month(lake, *rest[0]).explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in out.getvalue()
    silver.unpersist()


def test_jobs_that_replace_one_table_at_the_same_time(spark, tmp_path):
    """Each writer gets its own rows back, and the table is one of them as a whole."""
    from concurrent.futures import ThreadPoolExecutor

    def write(n):
        return Lakehouse(spark, root=str(tmp_path)).overwrite(spark.range(n * 100), "silver", "shared").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write, range(1, 5))) == [100, 200, 300, 400]
    assert Lakehouse(spark, root=str(tmp_path)).read("silver", "shared").count() in {100, 200, 300, 400}
