"""Streaming ingestion of landed files into the raw tables, each file once.

Landed files arrive as drops of line rows ``(file_path, line_no, line)``, a
whole file per drop.  Each micro-batch parses its files with the landing
parser and appends their records to the target tables under declared
schemas (a value that does not convert becomes NULL).  Writes are keyed by
batch id, so a replayed batch rewrites the same files: with the checkpoint,
every file is counted exactly once however often the job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans.bronze import text_table, typed_table
from retailflow.sources import landing as L
from retailflow.streaming.common import read_drops, read_or_empty, run_available

LANDING_SCHEMA = "file_path string, line_no bigint, line string"

# Declared column names and types of each raw table fed by landed files.
TARGET_SCHEMAS = {
    "sales": [
        ("date", "string"),
        ("product_category", "string"),
        ("price", "double"),
        ("discount", "double"),
        ("customer_segment", "string"),
        ("marketing_spend", "double"),
        ("units_sold", "int"),
    ],
    "orders": [
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("eval_set", "string"),
        ("order_number", "int"),
        ("order_dow", "int"),
        ("order_hour_of_day", "int"),
        ("days_since_prior_order", "double"),
    ],
    "order_lines_prior": [("order_id", "bigint"), ("product_id", "bigint"), ("add_to_cart_order", "int"), ("reordered", "int")],
    "order_lines_train": [("order_id", "bigint"), ("product_id", "bigint"), ("add_to_cart_order", "int"), ("reordered", "int")],
    "products": [("product_id", "bigint"), ("product_name", "string"), ("aisle_id", "bigint"), ("department_id", "bigint")],
    "aisles": [("aisle_id", "bigint"), ("aisle", "string")],
    "departments": [("department_id", "bigint"), ("department", "string")],
}


class LandingStream:
    """Ingest landed-file drops from ``drops`` into raw tables under ``out_root``."""

    def __init__(self, spark: SparkSession, drops: str, out_root: str, checkpoint_root: str):
        self.spark = spark
        self.drops = drops
        self.out = out_root.rstrip("/")
        self.ckpt = checkpoint_root.rstrip("/")

    def process(self) -> None:
        lines = read_drops(self.spark, self.drops, LANDING_SCHEMA)
        out = self.out

        def ingest(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            hdr = L.headers(batch).filter("valid").withColumn("target", L.target_of(F.col("file_path")))
            hdr = hdr.filter(F.col("target").isNotNull()).persist()
            hdr.select("file_path", "target").write.mode("overwrite").parquet(f"{out}/_files/b={batch_id}")
            recs = L.records(batch, hdr)
            for target, cols in TARGET_SCHEMAS.items():
                names = [c for c, _ in cols]
                typed = typed_table(text_table(recs, target, names), names, dict(cols))
                typed.write.mode("overwrite").parquet(f"{out}/{target}/b={batch_id}")
            hdr.unpersist()
            batch.unpersist()

        run_available(lines.writeStream.foreachBatch(ingest), f"{self.ckpt}/landing_ingest")

    def table(self, target: str) -> DataFrame:
        schema = ", ".join(f"{c} {t}" for c, t in TARGET_SCHEMAS[target])
        return read_or_empty(self.spark, f"{self.out}/{target}", f"{schema}, _ingest_ts timestamp, _source_file string, b bigint")

    def summary(self) -> DataFrame:
        """Per target with a file: files, rows and columns; plus a total row with ``table`` NULL."""
        files = read_or_empty(self.spark, f"{self.out}/_files", "file_path string, target string, b bigint")
        per_files = files.groupBy(F.col("target").alias("table")).agg(F.count_distinct("file_path").alias("files"))
        rows = None
        for target in TARGET_SCHEMAS:
            r = self.table(target).agg(F.lit(target).alias("table"), F.count(F.lit(1)).alias("rows"))
            rows = r if rows is None else rows.unionByName(r)
        widths = self.spark.createDataFrame(
            [(t, len(c) + 2) for t, c in TARGET_SCHEMAS.items()], "table string, columns int"
        )
        per = per_files.join(rows, "table").join(widths, "table").select(
            "table", F.col("files").cast("long"), F.col("rows").cast("long"), "columns"
        )
        total = per.agg(
            F.lit(None).cast("string").alias("table"),
            F.coalesce(F.sum("files"), F.lit(0)).cast("long").alias("files"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
            F.lit(None).cast("int").alias("columns"),
        )
        return per.unionByName(total)
