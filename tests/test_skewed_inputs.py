"""Jobs stay exact when one group holds most of the rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from retailflow.operators.replicate import replicate_rows
from retailflow.plans import sales as S


def test_percentiles_exact_with_one_hot_category(spark):
    # made-up skewed prices: one category holds 80 % of the rows
    rows = spark.range(0, 60000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias(
            "product_category"
        ),
        ((F.col("id") * 7919) % 20000 / 100.0).alias("price"),
    )
    got = {r["product_category"]: r for r in S.price_percentiles_by_category(rows.repartition(6)).collect()}
    data: dict[str, list[float]] = {}
    for r in rows.collect():
        data.setdefault(r[0], []).append(r[1])
    for cat, vals in data.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["rows"] == n and got[cat]["max_price"] == vals[-1]
        for p in (25, 50, 75):
            assert got[cat][f"p{p}"] == vals[math.ceil(p * n / 100) - 1]


def test_replicate_rows_splits_a_huge_count(spark):
    counted = spark.createDataFrame([("a", 250_001), ("b", 3), ("c", 0)], "k string, n long")
    out = replicate_rows(counted, "n", chunk=100_000)
    got = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 250_001, "b": 3}


def test_replicated_rows_are_spread_over_partitions(spark):
    from retailflow.operators.replicate import replicate_rows

    df = spark.createDataFrame([(i, 10) for i in range(400)], "k long, n long")
    out = replicate_rows(df, "n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 4000 and max(sizes) < 4000
