"""Different customers in any span of hours, from stored sketches.

Distinct counts don't add up: a customer who orders at nine and at ten counts
once from nine to ten.  Sketches do, so one is stored per weekday and hour, and
every window is answered from these 168, however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans.history import ORDER_COLUMNS, latest_per_key
from retailflow.sources.lake import Lakehouse
from retailflow.sources.tables import GROCERY_ORDERS, read_raw

#: 2 ** 15 registers: a standard error of about 0.5 %, in 16 KB.
SKETCH_LOG_SIZE = 15


def hourly_customers(orders: DataFrame) -> DataFrame:
    """Orders and a sketch of their customers per weekday (0 to 6) and hour (0 to 23)."""
    timed = orders.filter(F.col("order_dow").between(0, 6) & F.col("order_hour_of_day").between(0, 23))
    return timed.groupBy("order_dow", F.col("order_hour_of_day").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg(F.col("user_id").cast("long"), F.lit(SKETCH_LOG_SIZE)).alias("customers")
    )


def all_windows(spark: SparkSession) -> DataFrame:
    """Every span of hours of every weekday: ``order_dow, from_hour, to_hour``."""
    days = spark.range(7).select(F.col("id").cast("int").alias("order_dow"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("from_hour"))
    return days.withColumn("to_hour", F.explode(F.sequence("from_hour", F.lit(23))))


def customers_in(windows: DataFrame, hourly: DataFrame) -> DataFrame:
    """Exact orders and estimated customers of each window, both 0 where nobody orders."""
    hours = windows.withColumn("hour", F.explode(F.sequence("from_hour", "to_hour")))
    return hours.join(F.broadcast(hourly), ["order_dow", "hour"], "left").groupBy("order_dow", "from_hour", "to_hour").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double"), F.lit(0.0)).alias("customers"),
    )


# --- jobs over a raw root ----------------------------------------------------------


def customers_by_time_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the hourly sketches as ``gold.hourly_customers`` and answer all windows from them."""
    orders = latest_per_key(read_raw(spark, root, GROCERY_ORDERS), "order_id", ORDER_COLUMNS)
    return customers_in(all_windows(spark), Lakehouse(spark, source=root).publish(hourly_customers(orders), "gold", "hourly_customers"))
