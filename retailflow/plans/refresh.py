"""The layered refresh: landed files → bronze → silver → gold, resumable.

Steps run in order and stop at the first failure:

1. ``bronze``: every landed file into the seven raw tables;
2. ``silver_sales`` and ``silver_order_lines`` over the new raw tables;
3. the four marts over the cleaned tables.

Each step fingerprints its inputs (the landing data and load time for
bronze, the versions of upstream tables otherwise) and writes its tables into
fresh version folders named by that fingerprint.  Only after every table of a
step is written does the step append one entry to the refresh log
(``<warehouse>/_refresh_log``), which names the current version of each
table.  Readers resolve tables through the log, so they see a table's old or
new version, never a partial one.  A restarted refresh skips steps already
logged with the same fingerprint and redoes the rest, so it ends with the
same tables as an uninterrupted run.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import baskets, bronze, sales
from retailflow.sources import landing as L
from retailflow.sources.csv_files import read_lines
from retailflow.sources.lake import CATALOG, Lakehouse, read_entries, register_table, write_entry
from retailflow.sources.tables import LANDING_FILES, read_raw

LOGGER = logging.getLogger(__name__)
LOG = "_refresh_log"
LOG_SCHEMA = "step string, fingerprint string, tables string, finished_at timestamp"
#: Columns of the raw tables, for those that no file has landed for.
RAW_COLUMNS = {
    "bronze.sales": "date string, product_category string, price double, discount double, customer_segment string,"
    " marketing_spend double, units_sold int",
    "bronze.orders": "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, order_hour_of_day int,"
    " days_since_prior_order double",
    "bronze.order_lines_prior": "order_id bigint, product_id bigint, add_to_cart_order int, reordered int",
    "bronze.order_lines_train": "order_id bigint, product_id bigint, add_to_cart_order int, reordered int",
    "bronze.products": "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "bronze.aisles": "aisle_id bigint, aisle string",
    "bronze.departments": "department_id bigint, department string",
}
#: Rejected files that a warning or an error names, at most.
NAMED_FILES = 100
BRONZE_TABLES = [t for t, _ in L.TARGETS]
STEP_ORDER = (
    "bronze",
    "silver_sales",
    "silver_order_lines",
    "gold_monthly_by_category",
    "gold_segment_by_category",
    "gold_top_products",
    "gold_orders_by_dow_hour",
)


@dataclass
class TableVersion:
    layer: str
    table: str
    path: str
    rows: int
    columns: int


class Refresh:
    """One refresh of a warehouse from landed lines, every table in the format ``fmt``."""

    def __init__(self, landing: DataFrame, warehouse: str, load_ts=None, namespace_prefix: str = "", fmt: str = "parquet"):
        self.spark = landing.sparkSession
        self.landing = landing
        self.fmt = fmt.lower()
        self.warehouse = warehouse.rstrip("/")
        self.load_ts = load_ts
        self.prefix = namespace_prefix

    # --- the log ------------------------------------------------------------------

    def _log_path(self) -> str:
        return f"{self.warehouse}/{LOG}"

    def finished(self) -> dict[tuple[str, str], list[TableVersion]]:
        """Finished steps by (step, fingerprint), with the tables each one wrote."""
        out = {}
        for r in read_entries(self.spark, self._log_path(), LOG_SCHEMA).orderBy("finished_at").collect():
            out[(r["step"], r["fingerprint"])] = [TableVersion(**t) for t in json.loads(r["tables"])]
        return out

    def _record(self, step: str, fingerprint: str, tables: list[TableVersion]) -> None:
        entry = [(step, fingerprint, json.dumps([t.__dict__ for t in tables]))]
        df = self.spark.createDataFrame(entry, "step string, fingerprint string, tables string")
        write_entry(df.withColumn("finished_at", F.current_timestamp()), self._log_path())

    # --- writing ------------------------------------------------------------------

    def _write(self, df: DataFrame, layer: str, table: str, fingerprint: str) -> TableVersion:
        version = Lakehouse(self.spark, root=f"{self.warehouse}/v_{fingerprint}", fmt=self.fmt)
        version.overwrite(df, layer, table)
        path = version.last_paths[f"{layer}.{table}"]
        return TableVersion(layer, table, path, version.last_counts[f"{layer}.{table}"], len(df.columns))

    def _fingerprint(self, *parts: str) -> str:
        return hashlib.sha1("|".join([self.fmt, *parts]).encode()).hexdigest()[:16]

    def _landing_fingerprint(self, landing: DataFrame) -> str:
        row = landing.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("file_path", "line_no", "line").cast("decimal(38,0)")).alias("h"),
        ).first()
        return self._fingerprint("landing", str(row["n"]), str(row["h"]), str(self.load_ts))

    def register(self, versions: list[TableVersion]) -> None:
        """Point catalog tables ``<layer>.<table>`` at the versions of a step.

        Raw tables that the step has no version of are taken out of the catalog.
        """
        if not {v.layer for v in versions} - {"bronze"}:
            with CATALOG:
                for table in set(BRONZE_TABLES) - {v.table for v in versions}:
                    self.spark.sql(f"DROP TABLE IF EXISTS `{self.prefix}bronze`.`{table}`")
        for v in versions:
            register_table(self.spark, f"{self.prefix}{v.layer}", v.table, v.path, self.fmt)

    # --- steps --------------------------------------------------------------------

    def rejected_files(self) -> DataFrame:
        """Landed files left out because their header names collide or are empty: ``file_path, message``."""
        return bronze.invalid_headers(self.landing)

    def run(self, until: str | None = None, strict: bool = False) -> DataFrame:
        """Run (or resume) the refresh, optionally stopping after step ``until``; returns the inventory.

        Files that can't be read are named in a warning, and ``bronze/_ingest_errors``
        lists them.  With ``strict`` nothing is written while there are any.
        """
        if until is not None and until not in STEP_ORDER:
            raise ValueError(f"unknown step {until!r}; steps are {STEP_ORDER}")
        rejected = [f"{r['file_path']}: {r['message']}" for r in self.rejected_files().limit(NAMED_FILES).collect()]
        if rejected and strict:
            raise ValueError("unreadable headers in " + "; ".join(rejected))
        for message in rejected:
            LOGGER.warning("left out %s", message)
        for layer in ("bronze", "silver", "gold"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}`")
        done = self.finished()
        current: dict[str, TableVersion] = {}

        def step(name: str, fingerprint: str, build) -> None:
            key = (name, fingerprint)
            versions = done[key] if key in done else build(fingerprint)
            self._record(name, fingerprint, versions)  # a skipped step's tables are current again
            for v in versions:
                current[f"{v.layer}.{v.table}"] = v
            self.register(versions)

        def read(name: str) -> DataFrame:
            if name not in current:  # no file for this table has landed
                return self.spark.createDataFrame([], f"{RAW_COLUMNS[name]}, _ingest_ts timestamp, _source_file string")
            return self.spark.read.format(self.fmt).load(current[name].path)

        def version_of(name: str) -> str:
            return current[name].path if name in current else "absent"

        def build_bronze(fp: str) -> list[TableVersion]:
            version = Lakehouse(self.spark, root=f"{self.warehouse}/v_{fp}", fmt=self.fmt)
            summary = bronze.ingest_all(self.landing, version, ts=self.load_ts).collect()
            return [
                TableVersion("bronze", r["table"], version.last_paths[f"bronze.{r['table']}"], r["rows"], r["columns"])
                for r in summary
                if r["table"] is not None
            ]

        steps = [("bronze", lambda: self._landing_fingerprint(self.landing), build_bronze)]

        def silver_sales_fp() -> str:
            return self._fingerprint("silver_sales", version_of("bronze.sales"))

        def build_silver_sales(fp: str) -> list[TableVersion]:
            return [self._write(sales.clean_sales(read("bronze.sales")), "silver", "sales", fp)]

        def lines_fp() -> str:
            names = ["orders", "order_lines_prior", "order_lines_train", "products", "aisles", "departments"]
            return self._fingerprint("silver_order_lines", *[version_of(f"bronze.{n}") for n in names])

        def build_lines(fp: str) -> list[TableVersion]:
            fact = baskets.enrich_order_lines(
                read("bronze.order_lines_prior"),
                read("bronze.order_lines_train"),
                read("bronze.orders"),
                read("bronze.products"),
                read("bronze.aisles"),
                read("bronze.departments"),
                ts=self.load_ts,
            )
            return [self._write(fact, "silver", "order_lines", fp)]

        def gold(name: str, source: str, build_mart, order) -> tuple:
            def fp() -> str:
                return self._fingerprint(name, current[source].path, str(self.load_ts))

            def build(f: str) -> list[TableVersion]:
                mart = sales.stamp(build_mart(read(source)), "_gold_ts", self.load_ts).orderBy(*order())
                return [self._write(mart, "gold", name, f)]

            return (f"gold_{name}", fp, build)

        steps += [
            ("silver_sales", silver_sales_fp, build_silver_sales),
            ("silver_order_lines", lines_fp, build_lines),
            gold("monthly_by_category", "silver.sales", sales.monthly_by_category, sales.monthly_order),
            gold("segment_by_category", "silver.sales", sales.segment_by_category, sales.segment_order),
            gold(
                "top_products",
                "silver.order_lines",
                baskets.top_products,
                lambda: [F.col("times_ordered").desc(), F.col("product_id")],
            ),
            gold(
                "orders_by_dow_hour",
                "silver.order_lines",
                baskets.orders_by_dow_hour,
                lambda: [F.col("order_dow"), F.col("order_hour_of_day")],
            ),
        ]
        for name, fingerprint, build in steps:
            step(name, fingerprint(), build)
            if until == name:
                break
        return self.inventory(list(current.values()))

    def inventory(self, versions: list[TableVersion]) -> DataFrame:
        rows = [(v.layer, v.table, v.rows, v.columns) for v in versions]
        return self.spark.createDataFrame(rows, "layer string, table_name string, rows bigint, columns int")


def run_refresh(spark: SparkSession, raw_root: str, warehouse: str, load_ts=None, until: str | None = None, strict: bool = False) -> DataFrame:
    """Run or resume the layered refresh; returns the table inventory."""
    return Refresh(read_raw(spark, raw_root, LANDING_FILES), warehouse, load_ts).run(until, strict)


def refresh_from_files(spark: SparkSession, folder: str, warehouse: str, fmt: str = "parquet", load_ts=None, strict: bool = False) -> DataFrame:
    """Refresh all layers from the CSV files under ``folder``; returns the inventory with the storage format.

    The tables always equal a first run over the folder's present files: a step
    is skipped only if its input has the same content as before.
    """
    refresh = Refresh(read_lines(spark, folder), warehouse, load_ts, fmt=fmt)
    return refresh.run(strict=strict).select("layer", "table_name", F.lit(refresh.fmt).alias("format"), "rows", "columns")


def layer_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Tables of the latest finished refresh steps, with row and column counts."""
    log = read_entries(spark, f"{warehouse.rstrip('/')}/{LOG}", LOG_SCHEMA)
    latest = log.groupBy("step").agg(F.max(F.struct("finished_at", "tables")).alias("e"))
    schema = "array<struct<layer:string,table:string,path:string,rows:bigint,columns:int>>"
    tables = latest.select(F.explode(F.from_json("e.tables", schema)).alias("t"))
    return tables.select(
        F.col("t.layer").alias("layer"),
        F.col("t.table").alias("table_name"),
        F.col("t.rows").alias("rows"),
        F.col("t.columns").alias("columns"),
    )


# --- jobs over a raw root ----------------------------------------------------------
# Each ``<name>_job(spark, root)`` runs ``<name>`` over the raw tables under ``root``.


def _warehouse(spark: SparkSession, root: str) -> str:
    return f"{Lakehouse(spark, source=root).root}/refresh"


def medallion_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return run_refresh(spark, root, _warehouse(spark, root))


def layer_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    warehouse = _warehouse(spark, root)
    run_refresh(spark, root, warehouse)
    return layer_inventory(spark, warehouse)


def medallion_resume_after_stop_job(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after the cleaned sales step, then restarted to completion."""
    warehouse = f"{Lakehouse(spark, source=root).root}/refresh_resume"
    run_refresh(spark, root, warehouse, until="silver_sales")
    return run_refresh(spark, root, warehouse)
