"""The few products that together reach the most orders.

Picking the products sold most often isn't enough: they sell to the same
orders.  Here each pick is the product found in the most orders that no earlier
pick is in.  Every order is taken apart twice at most: once for the first
counts, and again when a pick reaches it, to take it off the counts of its other
products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.relational import union_sources
from retailflow.sources.lake import ensure_checkpoint_dir
from retailflow.sources.tables import RawTables

PICKS = 20


def order_coverage(lines: DataFrame, picks: int = PICKS) -> DataFrame:
    """Up to ``picks`` rows of ``rank, product_id, new_orders, total_orders, share_pct``.

    ``lines`` has ``order_id`` and ``product_id``; repeated lines change nothing.
    Ties go to the smallest product.  Lines without an order belong to none, and
    an order whose lines name no product counts only in the share's total.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    orders = lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    orders = orders.select("items").checkpoint()
    n_orders = orders.count()

    def counts(part: DataFrame, sign: int) -> DataFrame:
        return part.select(F.explode("items").alias("product_id")).groupBy("product_id").agg((F.count(F.lit(1)) * sign).alias("n"))

    gains, found, covered = counts(orders, 1).checkpoint(), [], 0
    for rank in range(1, picks + 1):
        best = gains.orderBy(F.desc("n"), "product_id").first()
        if best is None:
            break
        taken = F.array(*[F.lit(row[1]) for row in found]).cast("array<bigint>")
        covered += best["n"]
        found.append((rank, best["product_id"], best["n"], covered, 100 * covered / n_orders))
        reached = orders.filter(F.array_contains("items", F.lit(best["product_id"])) & ~F.arrays_overlap("items", taken))
        left = gains.union(counts(reached, -1)).groupBy("product_id").agg(F.sum("n").alias("n"))
        gains = left.filter("n > 0").checkpoint()
    return spark.createDataFrame(found, "rank int, product_id bigint, new_orders bigint, total_orders bigint, share_pct double")


def product_order_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """The products for a promotion that should touch as many grocery orders as possible."""
    tables = RawTables(spark, root)
    columns = [F.col(c).try_cast("bigint").alias(c) for c in ("order_id", "product_id")]
    return order_coverage(union_sources(tables.grocery_lines_prior.select(columns), tables.grocery_lines_train.select(columns)))
