"""Streaming grocery jobs: running product counts and first-delivery order cells.

Line drops (prior and train merged) and order drops arrive with one
``_ingest_ts`` per batch, in increasing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.scalar import weekday_name
from retailflow.operators.relational import spread_by
from retailflow.streaming.common import BatchVersions, read_drops, read_or_empty, run_available, write_new_keys

LINES_SCHEMA = (
    "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, _ingest_ts timestamp, _source_file string"
)
ORDERS_SCHEMA = (
    "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
    "days_since_prior_order double, _ingest_ts timestamp, _source_file string"
)

PAIR = ["product_id", "order_id"]
FEW_ROWS = 1_000_000  # ids of so many rows fit into every task
MOST_ROWS_PER_TASK = 5_000_000


class BasketStreams:
    """The grocery streaming jobs over line and order drop folders."""

    def __init__(self, spark: SparkSession, out_root: str, checkpoint_root: str):
        self.spark = spark
        self.out = out_root.rstrip("/")
        self.ckpt = checkpoint_root.rstrip("/")

    # running product counts ------------------------------------------------------

    def process_product_counts(self, line_drops: str) -> None:
        """Update per-product line, order and reorder counts from new line drops.

        Lines and reorders are summed; an order counts for a product when their
        pair comes first, in this batch or an earlier one.  The counts are small
        (one row per product) and are rewritten whole after each batch.
        """
        state = BatchVersions(self.spark, f"{self.ckpt}/product_counts_state")
        path = self.product_counts_path()

        def fold(batch: DataFrame, batch_id: int) -> None:
            lines = batch.groupBy("product_id").agg(
                F.count(F.lit(1)).alias("lines"), F.lit(0).cast("long").alias("orders"), F.sum("reordered").alias("reordered")
            )
            bought = batch.filter("order_id IS NOT NULL").select(*PAIR)
            pairs = write_new_keys(spread_by(bought, "order_id", most_rows_per_task=MOST_ROWS_PER_TASK), batch_id, state, PAIR, [], PAIR, few=batch.count() <= FEW_ROWS)
            orders = pairs.groupBy("product_id").agg(
                F.lit(0).cast("long").alias("lines"), F.count(F.lit(1)).alias("orders"), F.lit(0).cast("long").alias("reordered")
            )
            parts = lines.unionByName(orders)
            prev = state.latest_before(batch_id)
            if prev is not None:
                parts = state.read(prev, "counts").unionByName(parts)
            sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "orders", "reordered")]
            state.write(batch_id, "counts", parts.groupBy("product_id").agg(*sums))
            state.read(batch_id, "counts").write.mode("overwrite").parquet(path)
            state.complete(batch_id)

        lines = read_drops(self.spark, line_drops, LINES_SCHEMA)
        run_available(lines.writeStream.foreachBatch(fold), f"{self.ckpt}/product_counts")

    def product_counts_path(self) -> str:
        return f"{self.out}/product_counts"

    def product_counts(self) -> DataFrame:
        return self.spark.read.parquet(self.product_counts_path())

    # first delivery per order, counted per weekday and hour ---------------------------

    def process_order_cells(self, order_drops: str) -> None:
        """Count each order once, in the weekday/hour cell of its first delivery.

        The first delivery per order is the earliest load, then the smallest
        file, then the least weekday and hour, NULLs first; new orders of each
        batch are added to small versioned cell counts.
        """
        state = BatchVersions(self.spark, f"{self.ckpt}/order_cells_state")
        path = f"{self.out}/orders_by_dow_hour"
        cell = ["order_dow", "order_hour_of_day"]
        first = ["_ingest_ts", "_source_file", *cell]

        def fold(batch: DataFrame, batch_id: int) -> None:
            copies = spread_by(batch.select("order_id", *first), "order_id")
            new = write_new_keys(copies, batch_id, state, ["order_id"], first, ["order_id", *cell], few=batch.count() <= FEW_ROWS)
            part = new.groupBy(*cell).agg(F.count(F.lit(1)).alias("orders"))
            prev = state.latest_before(batch_id)
            cells = part if prev is None else state.read(prev, "cells").unionByName(part)
            state.write(batch_id, "cells", cells.groupBy(*cell).agg(F.sum("orders").cast("long").alias("orders")))
            state.read(batch_id, "cells").write.mode("overwrite").parquet(path)
            state.complete(batch_id)

        run_available(read_drops(self.spark, order_drops, ORDERS_SCHEMA).writeStream.foreachBatch(fold), f"{self.ckpt}/order_cells")

    def order_cells(self) -> DataFrame:
        cells = read_or_empty(self.spark, f"{self.out}/orders_by_dow_hour", "order_dow int, order_hour_of_day int, orders bigint")
        return cells.select("order_dow", "order_hour_of_day", weekday_name("order_dow").alias("day_name"), "orders")
