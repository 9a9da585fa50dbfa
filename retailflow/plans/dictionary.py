"""Data dictionary of the published tables, for people who query them in SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import baskets, sales
from retailflow.sources.lake import catalog_table
from retailflow.sources.tables import MART_DESCRIPTIONS

#: Each published table and the job that writes it.
PUBLISHED = {
    ("silver", "sales"): sales.silver_sales_job,
    ("silver", "order_lines"): baskets.silver_order_lines_job,
    ("gold", "monthly_by_category"): sales.monthly_by_category_job,
    ("gold", "segment_by_category"): sales.segment_by_category_job,
    ("gold", "top_products"): baskets.top_products_job,
    ("gold", "orders_by_dow_hour"): baskets.orders_by_dow_hour_job,
}


def describe_table(df: DataFrame, layer: str, table: str) -> DataFrame:
    """One row per column: position, name, type, the table's rows, and those where it is NULL."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(df[c].isNull()) for c in df.columns]).alias("nulls"))
    columns = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in df.schema])
    each = counts.select("rows", F.posexplode(F.arrays_zip(columns.alias("column"), F.col("nulls"))).alias("i", "c"))
    return each.select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), (F.col("i") + 1).alias("position"),
        F.col("c.column.name").alias("column_name"), F.col("c.column.type").alias("data_type"), "rows", F.col("c.nulls").alias("nulls"),
    )


def mart_publish_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts and report each with its rows and the description that the catalog holds."""
    reports = []
    for table in MART_DESCRIPTIONS:
        PUBLISHED["gold", table](spark, root)
        described = F.lit(spark.catalog.getTable(f"gold.{table}").description).alias("description")
        reports.append(catalog_table(spark, "gold", table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), described, "rows"))
    return reduce(DataFrame.unionByName, reports)


def catalog_data_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cleaned tables and marts, each by its own job, and describe them as the catalog shows them."""
    for publish in PUBLISHED.values():
        publish(spark, root)
    described = [describe_table(catalog_table(spark, *name), *name) for name in PUBLISHED]
    return reduce(DataFrame.unionByName, described)
