"""Order lines are dealt to tasks by their number: narrow lines take far more memory than their shuffled size tells."""

from pyspark.sql import functions as F

from retailflow.plans.baskets import dedup_lines, judged_survivors, ordered_lines, tagged_lines


def test_no_task_gets_many_more_lines_than_others(spark):
    lines = spark.range(4_000_000).select((F.col("id") % 400_000).alias("order_id"), F.col("id").alias("product_id"), F.lit(1).alias("add_to_cart_order"), F.lit(0).alias("reordered"))
    kept = dedup_lines(tagged_lines(lines, lines.limit(0)))
    counts = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 4_000_000 and max(counts) < 600_000


def test_orders_are_not_sent_whole_to_every_task(spark):
    lines = spark.createDataFrame([(1, 7, 1, 0), (2, 7, 1, 1), (3, 8, 1, 1)], "order_id long, product_id long, add_to_cart_order int, reordered int")
    orders = spark.createDataFrame([(1, 5, "prior", 1, 3, 9, None), (2, None, "prior", 1, 3, 9, None)], "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double")
    kept = ordered_lines(lines, lines.limit(0), orders)
    judged = judged_survivors(lines, lines.limit(0), orders, lines.select("product_id"))
    assert [r["order_id"] for r in kept.collect()] == [1]
    assert {r["order_id"]: r["reason"] for r in judged.collect()} == {1: None, 2: "null_user", 3: "missing_order"}
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (kept, judged)]
    assert all("SortMergeJoin [order_id" in plan and "BroadcastHashJoin [order_id" not in plan for plan in plans)
