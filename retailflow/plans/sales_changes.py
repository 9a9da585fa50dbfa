"""Sales marts that follow changes: files are delivered, withdrawn or replaced, and only what that touches is computed.

Each mart is stored as exact sums and counts per group.  A change is turned into
signed sales: +1 for a sale that counts from now on, -1 for one that no longer
does.  A sale is often delivered in several files and counts once while any of
them does, so old and new rows are compared with those of the other files, in the
touched months alone.  The signed sales are added to the sums of their groups.

A change can stop anywhere and be taken up again.  Its rows go to a folder of
their own, and the new sums of the touched groups are written down beside it.
One log entry then makes the change count.  Only after that are the sums put in
place, and since they are totals rather than differences, doing so again after a
stop adds nothing twice.  One change runs at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.rounding import MONEY, money
from retailflow.plans.sales import BUSINESS_COLUMNS, add_revenue, monthly_measures, segment_measures, valid_sales
from retailflow.sources.lake import ensure_checkpoint_dir, read_entries, write_entry

ROW_SCHEMA = (
    "date date, product_category string, price double, discount double, customer_segment string, marketing_spend double,"
    " units_sold int, file string, version string, period int"
)
LOG_SCHEMA = "at long, change string, file string, counts boolean"
APPLIED_SCHEMA = "change string"
#: Summed columns by name in a mart, and the counts of their non-null values.
SUMS = {"rev": "total_revenue", "price_sum": "price", "disc_sum": "discount", "spend": "marketing_spend"}
COUNTS = {"rev": "rev_n", "price_sum": "price_n", "disc_sum": "disc_n", "spend": "spend_n"}
MARTS = {
    "monthly": ("year int, month int, product_category string", monthly_measures),
    "segment": ("customer_segment string, product_category string", segment_measures),
}


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _sum_columns() -> list[str]:
    return [*SUMS, *COUNTS.values(), "total_units", "num_transactions"]


def signed_sums(signed: DataFrame, keys: list[str]) -> DataFrame:
    """Sums and counts per group of sales that each count ``sign`` times."""
    sign = F.col("sign")
    sums = [F.coalesce(F.sum(money(c) * sign), F.lit(0)).cast(MONEY).alias(name) for name, c in SUMS.items()]
    counts = [F.sum(F.when(F.col(c).isNotNull(), sign).otherwise(0)).alias(COUNTS[name]) for name, c in SUMS.items()]
    return signed.groupBy(*keys).agg(*sums, *counts, F.sum(F.col("units_sold") * sign).alias("total_units"), F.sum(sign).alias("num_transactions"))


class SalesMarts:
    """The monthly and the segment mart over the files that count, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        ensure_checkpoint_dir(spark)

    def deliver(self, raw: DataFrame) -> None:
        """Add the files of ``raw`` sales, or replace what was delivered under the same name."""
        self._change(raw, raw.select(F.col("_source_file").alias("file")).distinct(), counts=True)

    def withdraw(self, files: DataFrame) -> None:
        """Take back the files named in the column ``_source_file``; unknown ones don't matter."""
        nothing = self.spark.createDataFrame([], ROW_SCHEMA).withColumns({"_ingest_ts": F.lit(None), "_source_file": F.col("file")})
        self._change(nothing, files.select(F.col("_source_file").alias("file")).distinct(), counts=False)

    def monthly(self) -> DataFrame:
        return self._mart("monthly")

    def segment(self) -> DataFrame:
        return self._mart("segment")

    def _mart(self, name: str) -> DataFrame:
        self._finish()
        known = {total: F.when(F.col(n) > 0, F.col(total)) for total, n in COUNTS.items()}
        return MARTS[name][1](self._sums(name).filter("num_transactions > 0").withColumns(known))

    def _sums(self, name: str) -> DataFrame:
        """Stored sums; a group without sales keeps a row of zeros."""
        counts = ", ".join(f"{c} {MONEY if c in SUMS else 'long'}" for c in _sum_columns())
        return self._stored(name, f"{MARTS[name][0]}, {counts}, group string")

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], schema)

    def _files(self) -> DataFrame:
        """The change that each file's rows come from, of files that count."""
        log = read_entries(self.spark, f"{self.folder}/log", LOG_SCHEMA)
        latest = log.groupBy("file").agg(F.max_by(F.struct("change", "counts"), "at").alias("last"))
        return latest.filter("last.counts").select("file", F.col("last.change").alias("version"))

    def _change(self, raw: DataFrame, files: DataFrame, counts: bool) -> None:
        self._finish()
        change, files = uuid.uuid4().hex, files.checkpoint()
        period = (F.year("date") * 12 + F.month("date")).alias("period")
        new = valid_sales(raw).select(*BUSINESS_COLUMNS, F.col("_source_file").alias("file"), period).distinct()
        new.withColumn("version", F.lit(change)).write.mode("append").partitionBy("version", "period").parquet(f"{self.folder}/rows")
        self._prepare(change, files)
        entry = files.select(F.lit(time.time_ns()).alias("at"), F.lit(change).alias("change"), "file", F.lit(counts).alias("counts"))
        write_entry(entry, f"{self.folder}/log")
        self._finish()

    def _prepare(self, change: str, files: DataFrame) -> None:
        """Write down the sums that the touched groups will have."""
        rows = self._stored("rows", ROW_SCHEMA)
        changing = files.select("file", F.lit(True).alias("changing"))
        counted = rows.join(F.broadcast(self._files()), ["file", "version"]).join(changing, "file", "left")
        before = counted.select(*BUSINESS_COLUMNS, "period", F.when(F.col("changing"), "old").otherwise("other").alias("side"))
        after = rows.filter(F.col("version") == change).select(*BUSINESS_COLUMNS, "period", F.lit("new").alias("side"))
        touched = after.select("period").union(before.filter("side = 'old'").select("period")).distinct()
        months = [r["period"] for r in touched.collect()]  # a number per calendar month
        held = {side: F.max((F.col("side") == side).cast("int")) for side in ("old", "new", "other")}
        sales = before.union(after).filter(F.col("period").isin(months)).groupBy(*BUSINESS_COLUMNS).agg(*[c.alias(side) for side, c in held.items()])
        sign = F.greatest("new", "other") - F.greatest("old", "other")
        signed = add_revenue(sales.withColumn("sign", sign).filter("sign != 0")).checkpoint()
        for name, (group, _) in MARTS.items():
            keys = _columns(group)
            # a folder per group, named without regard to the characters in it
            delta = signed_sums(signed, keys).withColumn("group", F.sha2(F.to_json(F.struct(*keys)), 256)).checkpoint()
            current = self._sums(name).join(delta.select("group"), "group", "left_semi")
            totals = current.unionByName(delta).groupBy(*keys, "group").agg(*[F.sum(c).cast(MONEY if c in SUMS else "long").alias(c) for c in _sum_columns()])
            totals.write.parquet(f"{self.folder}/prepared/{change}/{name}")

    def _finish(self) -> None:
        """Put the sums of the last change in place, unless that was done."""
        log = read_entries(self.spark, f"{self.folder}/log", LOG_SCHEMA)
        change = log.agg(F.max_by("change", "at").alias("change")).first()["change"]
        applied = read_entries(self.spark, f"{self.folder}/applied", APPLIED_SCHEMA)
        if change is None or not applied.filter(F.col("change") == change).isEmpty():
            return
        for name in MARTS:
            self._put_in_place(change, name)
        write_entry(self.spark.createDataFrame([(change,)], APPLIED_SCHEMA), f"{self.folder}/applied")

    def _put_in_place(self, change: str, name: str) -> None:
        totals = self.spark.read.schema(self._sums(name).schema).parquet(f"{self.folder}/prepared/{change}/{name}")
        writer = totals.repartition("group").write.mode("overwrite").partitionBy("group").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.folder}/{name}")
