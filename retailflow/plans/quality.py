"""Cross-table quality reports and dashboard feeds over both datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.rounding import exact_ratio, money, round_decimal
from retailflow.functions.scalar import weekday_name
from retailflow.plans.baskets import fact_from
from retailflow.plans.sales import clean_sales
from retailflow.sources.tables import RawTables


def layer_quality_report(raw_sales: DataFrame, silver_sales: DataFrame, prior: DataFrame, train: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows before and after cleaning for sales and for order lines, in one table.

    ``diff`` can be negative for order lines, where repeated dimension keys
    multiply rows; ``pct_removed`` is 0.0 for an empty input.
    """
    parts = [
        raw_sales.select(F.lit("sales").alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("a")),
        silver_sales.select(F.lit("sales").alias("table_name"), F.lit(0).alias("b"), F.lit(1).alias("a")),
        prior.select(F.lit("order_lines").alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("a")),
        train.select(F.lit("order_lines").alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("a")),
        fact.select(F.lit("order_lines").alias("table_name"), F.lit(0).alias("b"), F.lit(1).alias("a")),
    ]
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    counts = both.groupBy("table_name").agg(F.sum("b").cast("long").alias("before"), F.sum("a").cast("long").alias("after"))
    diff = F.col("before") - F.col("after")
    return counts.select(
        "table_name",
        "before",
        "after",
        diff.alias("diff"),
        F.coalesce(exact_ratio(diff, F.col("before"), 100), F.lit(0.0)).alias("pct_removed"),
    )


def sales_by_weekday(silver: DataFrame) -> DataFrame:
    """Rows, units, revenue and average ticket per weekday of the sale date (0 = Sunday)."""
    wd = (F.dayofweek("date") - 1).alias("weekday")
    agg = silver.groupBy(wd).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("units_sold").cast("long").alias("units"),
        F.sum(money("total_revenue")).alias("rev"),
    )
    return agg.select(
        F.col("weekday").cast("int"),
        weekday_name("weekday").alias("day_name"),
        "rows",
        "units",
        round_decimal("rev").alias("revenue"),
        exact_ratio("rev", "rows").alias("avg_ticket"),
    )


def aisle_order_penetration(fact: DataFrame) -> DataFrame:
    """Per (department, aisle): orders containing it and their share of all orders.

    NULL names form their own groups; the order total is a scalar subquery.
    """
    pairs = fact.select("department", "aisle", "order_id").distinct()
    per = pairs.groupBy("department", "aisle").agg(F.count(F.lit(1)).alias("orders"))
    total = fact.agg(F.count_distinct("order_id")).scalar()
    return per.select("department", "aisle", "orders", exact_ratio(F.col("orders"), total, 100).alias("share_pct"))


def aisle_order_penetration_job(spark: SparkSession, root: str) -> DataFrame:
    return aisle_order_penetration(fact_from(RawTables(spark, root)))


def layer_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    raw = t.shop_sales
    return layer_quality_report(raw, clean_sales(raw), t.grocery_lines_prior, t.grocery_lines_train, fact_from(t))


def sales_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_weekday(clean_sales(RawTables(spark, root).shop_sales))
