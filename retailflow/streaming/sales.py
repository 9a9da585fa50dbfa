"""Streaming sales: cleaning with cross-batch dedup, the monthly mart,
a watermarked daily revenue with late-row counts, and a quarantine router.

Drops of raw sales arrive with one ``_ingest_ts`` per batch, in increasing
order.  All jobs write under an output root and keep progress under a
checkpoint root; rerunning after a stop continues where they left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.rounding import exact_ratio, money, round_decimal
from retailflow.plans.sales import (
    BUSINESS_COLUMNS,
    RAW_COLUMNS,
    SILVER_COLUMNS,
    add_revenue,
    rejection_reason,
    typed_sales,
)
from retailflow.streaming.common import (
    BatchVersions,
    read_drops,
    read_or_empty,
    run_available,
    write_new_keys,
)

MART_GROUP = ["year", "month", "product_category"]
_MART_SUM_NAMES = ["rev", "total_units", "price_sum", "price_n", "disc_sum", "disc_n", "spend"]


def _mart_sums() -> list:
    return [
        F.sum(money("total_revenue")).alias("rev"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.sum(money("price")).alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum(money("discount")).alias("disc_sum"),
        F.count("discount").alias("disc_n"),
        F.sum(money("marketing_spend")).alias("spend"),
    ]


def _measures(sums: DataFrame, *others: str) -> DataFrame:
    return sums.select(
        *others,
        *MART_GROUP,
        round_decimal("rev").alias("total_revenue"),
        F.col("total_units").cast("long").alias("total_units"),
        exact_ratio("price_sum", "price_n").alias("avg_price"),
        exact_ratio("disc_sum", "disc_n").alias("avg_discount_pct"),
        round_decimal("spend").alias("total_marketing_spend"),
        exact_ratio("rev", "total_units").alias("revenue_per_unit"),
    )


RAW_SALES_SCHEMA = (
    "date string, product_category string, price double, discount double, customer_segment string, "
    "marketing_spend double, units_sold int, _ingest_ts timestamp, _source_file string"
)
SILVER_SCHEMA = (
    "date date, product_category string, price double, discount double, customer_segment string, "
    "marketing_spend double, units_sold int, total_revenue double, year int, month int, "
    "_ingest_ts timestamp, _source_file string"
)
QUARANTINE_SCHEMA = RAW_SALES_SCHEMA + ", reason string"


def valid_sales(raw_stream: DataFrame) -> DataFrame:
    """The rows that pass the cleaning rules, repeats included."""
    valid = rejection_reason(typed_sales(raw_stream)).filter(F.col("reason").isNull())
    return add_revenue(valid).select(*SILVER_COLUMNS)


def sums_after_each_load(new: DataFrame, before: DataFrame | None) -> DataFrame:
    """The mart's sums for the groups that each load changed, as they stood after it; ``before`` comes with no load time."""
    part = new.groupBy("_ingest_ts", *MART_GROUP).agg(*_mart_sums())
    if before is not None:
        part = before.withColumn("_ingest_ts", F.lit(None).cast("timestamp")).unionByName(part)
    so_far = Window.partitionBy(*MART_GROUP).orderBy(F.col("_ingest_ts").asc_nulls_first())
    return part.select("_ingest_ts", *MART_GROUP, *[F.sum(c).over(so_far).alias(c) for c in _MART_SUM_NAMES])


class SalesStreams:
    """The sales streaming jobs over one drop folder."""

    def __init__(self, spark: SparkSession, drops: str, out_root: str, checkpoint_root: str):
        self.spark = spark
        self.drops = drops
        self.out = out_root.rstrip("/")
        self.ckpt = checkpoint_root.rstrip("/")

    def _raw(self) -> DataFrame:
        return read_drops(self.spark, self.drops, RAW_SALES_SCHEMA)

    # cleaned sales and the monthly mart ------------------------------------------

    def silver_path(self) -> str:
        return f"{self.out}/silver_sales"

    def mart_path(self) -> str:
        return f"{self.out}/monthly_by_category"

    def updates_path(self) -> str:
        return f"{self.out}/monthly_by_category_updates"

    def process(self, with_mart: bool = False) -> None:
        """Append newly kept rows to the cleaned table; optionally fold them into the monthly mart.

        New rows of batch ``b`` go to ``silver_sales/b=<b>`` (a replayed batch
        rewrites the same folder).  The mart keeps exact per-group sums as
        small versioned state and republishes the totals; the groups that each
        load changed, with their new measures, are added to a table of updates.
        """
        state = BatchVersions(self.spark, f"{self.ckpt}/silver_state")
        silver = self.silver_path()

        def fold(batch: DataFrame, batch_id: int) -> None:
            new = write_new_keys(
                batch, batch_id, state, BUSINESS_COLUMNS, ["_ingest_ts", "_source_file"], SILVER_COLUMNS, silver
            )
            if with_mart:
                prev = state.latest_before(batch_id)
                state.write(batch_id, "loads", sums_after_each_load(new, None if prev is None else state.read(prev, "sums")))
                loads = state.read(batch_id, "loads")
                last = F.max_by(F.struct(*_MART_SUM_NAMES), F.coalesce("_ingest_ts", F.timestamp_micros(F.lit(-(1 << 62)))))
                state.write(batch_id, "sums", loads.groupBy(*MART_GROUP).agg(last.alias("s")).select(*MART_GROUP, "s.*"))
                updates = _measures(loads.filter(F.col("_ingest_ts").isNotNull()), "_ingest_ts")
                updates.write.mode("overwrite").parquet(f"{self.updates_path()}/b={batch_id}")
                _measures(state.read(batch_id, "sums")).write.mode("overwrite").parquet(self.mart_path())
            state.complete(batch_id)

        run_available(valid_sales(self._raw()).writeStream.foreachBatch(fold), f"{self.ckpt}/silver")

    def process_silver(self) -> None:
        self.process(with_mart=False)

    def process_monthly(self) -> None:
        self.process(with_mart=True)

    def silver(self) -> DataFrame:
        return read_or_empty(self.spark, self.silver_path(), SILVER_SCHEMA + ", b bigint").drop("b")

    def monthly(self) -> DataFrame:
        return self.spark.read.parquet(self.mart_path())

    def monthly_updates(self) -> DataFrame:
        """The mart's changed groups after each load, with the load's time."""
        return self.spark.read.parquet(self.updates_path()).drop("b")

    # watermarked daily revenue ---------------------------------------------------

    def process_daily(self, lateness_days: int = 7) -> None:
        """Daily revenue with a lateness allowance; late rows are dropped and counted.

        The watermark of a load is the greatest valid date of all earlier
        loads minus ``lateness_days``, also when one batch holds many loads.
        Per-day totals and the running greatest date are small state tables
        versioned by batch id.
        """
        state = BatchVersions(self.spark, f"{self.ckpt}/daily_state")
        closed_path = self.closed_days_path()
        valid = rejection_reason(typed_sales(self._raw())).filter(F.col("reason").isNull())
        rows = add_revenue(valid).select("date", "total_revenue", "_ingest_ts")

        def fold(batch: DataFrame, batch_id: int) -> None:
            prev = state.latest_before(batch_id)
            if prev is None:
                daily = None
                max_date = None
            else:
                daily = state.read(prev, "daily")
                max_date = state.read(prev, "meta").first()["max_date"]
            per_load = batch.groupBy("_ingest_ts", "date").agg(F.count(F.lit(1)).alias("rows"), F.sum(money("total_revenue")).alias("rev"))
            state.write(batch_id, "loads", per_load)
            per_load = state.read(batch_id, "loads")
            # one row per load, so a single window over all of them stays small
            earlier = Window.orderBy("_ingest_ts").rowsBetween(Window.unboundedPreceding, -1)
            greatest = F.greatest(F.max("greatest").over(earlier), F.lit(max_date).cast("date"))
            loads = per_load.groupBy("_ingest_ts").agg(F.max("date").alias("greatest")).select("_ingest_ts", greatest.alias("before"))
            late = F.coalesce(F.col("date") < F.date_sub("before", lateness_days), F.lit(False))
            part = per_load.join(loads, "_ingest_ts").withColumn("late", late).groupBy("date").agg(
                F.coalesce(F.sum(F.when(~F.col("late"), F.col("rows"))), F.lit(0)).alias("kept_rows"),
                F.sum(F.when(~F.col("late"), F.col("rev"))).alias("rev"),
                F.coalesce(F.sum(F.when(F.col("late"), F.col("rows"))), F.lit(0)).alias("late_rows"),
            )
            merged = part if daily is None else daily.unionByName(part)
            merged = merged.groupBy("date").agg(
                F.sum("kept_rows").alias("kept_rows"), F.sum("rev").alias("rev"), F.sum("late_rows").alias("late_rows")
            )
            state.write(batch_id, "daily", merged)
            batch_max = per_load.agg(F.max("date").alias("m")).first()["m"]
            new_max = max([d for d in (max_date, batch_max) if d is not None], default=None)
            if new_max is not None:
                # days the watermark has now passed: later rows for them are late, so their
                # kept totals are final and are emitted once
                closes = F.col("date") < F.date_sub(F.lit(new_max), lateness_days)
                was_closed = F.lit(False) if max_date is None else F.col("date") < F.date_sub(F.lit(max_date), lateness_days)
                closed = state.read(batch_id, "daily").filter(closes & ~was_closed)
                closed.select("date", "kept_rows", round_decimal("rev").alias("revenue")).write.mode("overwrite").parquet(
                    f"{closed_path}/b={batch_id}"
                )
            meta = self.spark.createDataFrame([(new_max,)], "max_date date")
            state.write(batch_id, "meta", meta)

        run_available(rows.writeStream.foreachBatch(fold), f"{self.ckpt}/daily")

    def closed_days_path(self) -> str:
        return f"{self.out}/daily_revenue_closed"

    def closed_days(self) -> DataFrame:
        """Days emitted as the watermark passed them, each once, with their final kept totals."""
        return read_or_empty(self.spark, self.closed_days_path(), "date date, kept_rows bigint, revenue double, b bigint").drop("b")

    def daily(self) -> DataFrame:
        state = BatchVersions(self.spark, f"{self.ckpt}/daily_state")
        last = state.latest_before(1 << 62)
        if last is None:
            return self.spark.createDataFrame([], "date date, kept_rows bigint, revenue double, late_rows bigint")
        d = state.read(last, "daily")
        return d.select(
            "date",
            F.col("kept_rows").cast("long"),
            round_decimal("rev").alias("revenue"),
            F.col("late_rows").cast("long"),
        )

    # quarantine router -----------------------------------------------------------

    def quarantine_path(self) -> str:
        return f"{self.out}/sales_quarantine"

    def process_quarantine(self) -> None:
        """Route failing rows to the quarantine table and valid rows, unchanged, onward."""
        judged = rejection_reason(typed_sales(self._raw()))
        out_cols = [F.col("raw_date").alias("date")] + [F.col(c) for c in RAW_COLUMNS[1:]]
        quarantine, valid = self.quarantine_path(), f"{self.out}/sales_valid"

        def route(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            batch.filter(F.col("reason").isNotNull()).select(*out_cols, "reason").write.mode("overwrite").parquet(
                f"{quarantine}/b={batch_id}"
            )
            batch.filter(F.col("reason").isNull()).select(*out_cols).write.mode("overwrite").parquet(
                f"{valid}/b={batch_id}"
            )
            batch.unpersist()

        run_available(judged.writeStream.foreachBatch(route), f"{self.ckpt}/quarantine")

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, self.quarantine_path(), QUARANTINE_SCHEMA + ", b bigint").drop("b")
