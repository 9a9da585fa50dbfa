"""Layered table storage: bronze, silver and gold tables as Parquet datasets.

Tables live at ``<root>/<layer>/<table>``.  The root comes from the session
setting ``spark.retailflow.lakehouse`` when present, else from Spark's own
``spark.sql.warehouse.dir``, so on a cluster tables land on the shared
warehouse storage.  A table is replaced by writing a new folder and then
publishing it with one small log entry: readers see the old or the new rows
and never a half-written table, and jobs that replace a table at the same time
don't touch each other's files.  Rows are counted during the write with an
:class:`Observation` instead of a second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.sources.tables import MART_DESCRIPTIONS

LAKEHOUSE_CONF = "spark.retailflow.lakehouse"
LAYERS = ("bronze", "silver", "gold")


def lakehouse_root(spark: SparkSession) -> str:
    """Where layered tables are written for this session."""
    root = spark.conf.get(LAKEHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{warehouse.rstrip('/')}/retailflow"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Falls back to a folder under the lakehouse root (shared storage as well)
    when the session leaves the setting unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{lakehouse_root(spark)}/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the session's folder, or set one if unset."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


#: Held while a catalog table is dropped and created again, which isn't one step.
CATALOG = threading.Lock()


def register_table(spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet") -> None:
    """Point the catalog table ``database.table`` at the files under ``path``; files of an earlier version stay.

    Marts are stored with their description.
    """
    with CATALOG:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.catalog.createTable(f"{database}.{table}", path=path, source=fmt, description=MART_DESCRIPTIONS.get(table))


def catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A registered table by name."""
    with CATALOG:
        return spark.table(f"`{database}`.`{table}`")


ENTRY_SCHEMA = "at long, path string"
NANOSECONDS = 10**9


def write_entry(entry: DataFrame, log: str) -> None:
    """Add one small JSON entry to a log folder; entries never share a folder, so writers don't collide."""
    entry.coalesce(1).write.json(f"{log}/{time.time_ns()}_{uuid.uuid4().hex}")


def read_entries(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All entries of a log folder; none if it doesn't exist."""
    try:
        return spark.read.schema(schema).json(f"{log}/*")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _nanoseconds(at: dt.datetime | None) -> int:
    if at is None:
        return time.time_ns()
    return round((at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).timestamp()) * NANOSECONDS


class Lakehouse:
    """Read and replace layered tables under one root folder.

    Tables are stored in the format ``fmt``: Parquet by default; a transactional
    format can be named where its connector is installed.  ``source`` names the raw data the tables derive from; tables of different
    sources live in separate folders, so runs over different inputs never mix
    (for example a merge into a current table of another source's keys).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, source: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.fmt = fmt
        base = (root or lakehouse_root(spark)).rstrip("/")
        if source is not None:
            base = f"{base}/src_{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
        self.root = base
        self.last_counts: dict[str, int] = {}
        self.last_paths: dict[str, str] = {}
        self.written: set[str] = set()  # folders of versions that this object wrote

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def current_path(self, layer: str, table: str) -> str:
        """The folder published last; the table's own folder if its partitions are replaced in place."""
        latest = read_entries(self.spark, f"{self.path(layer, table)}/_published", ENTRY_SCHEMA)
        entry = latest.agg(F.max_by("path", "at").alias("path")).first()
        return entry["path"] or self.path(layer, table)

    def read(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        """The table as it is now, or as a remaining ``version`` of :meth:`versions` left it."""
        path = self.current_path(layer, table)
        if version is not None:
            found = self.versions(layer, table).filter(F.col("version") == version).first()
            if found is None:
                raise ValueError(f"{layer}.{table} has no version {version}")
            path = found["path"]
        return self.spark.read.format(self.fmt).load(path)

    def versions(self, layer: str, table: str) -> DataFrame:
        """Versions of a table that can be read: ``version, written_at, path``.

        They are numbered from 1 in order of writing, removed ones included.
        """
        published = read_entries(self.spark, f"{self.path(layer, table)}/_published", ENTRY_SCHEMA)
        removed = read_entries(self.spark, f"{self.path(layer, table)}/_removed", ENTRY_SCHEMA)
        numbered = published.withColumn("version", F.row_number().over(Window.orderBy("at", "path")))  # one small row per version
        written_at = F.timestamp_micros((F.col("at") / 1000).cast("long")).alias("written_at")
        return numbered.join(removed, "path", "left_anti").select("version", written_at, "path")

    def remove_versions(self, layer: str, table: str, older_than: dt.timedelta) -> list[str]:
        """Take versions off the list that were written more than ``older_than`` before the last one, which always stays.

        They are unlisted first, so nobody finds a version whose files are going.
        Files are deleted only of versions that this object wrote itself.  Folders
        of others are returned, for the storage's own clean-up.
        """
        listed = self.versions(layer, table)
        last = listed.agg(F.max("written_at").alias("at")).first()["at"]
        if last is None:
            return []
        old = [r["path"] for r in listed.filter(F.col("written_at") < F.lit(last - older_than)).collect()]
        if old:
            write_entry(self.spark.createDataFrame([(time.time_ns(), path) for path in old], ENTRY_SCHEMA), f"{self.path(layer, table)}/_removed")
        for path in self.written.intersection(old):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return [path for path in old if path not in self.written]

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table has been written, by resolving its files.

        A missing table fails analysis and returns False; when an
        ``Observation`` was used earlier in the session, Spark's listener bus
        also logs that failed probe at ERROR level, which is expected.
        """
        try:
            self.read(layer, table).schema
            return True
        except AnalysisException:
            return False

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | None = None,
        dynamic_partitions: bool = False,
        written_at: dt.datetime | None = None,
    ) -> DataFrame:
        """Replace a table's rows and schema; returns the rows just written, whatever others write later.

        With ``partition_by`` the table is laid out in Hive-style folders, and
        ``dynamic_partitions=True`` replaces only the partitions present in
        ``df`` (older partitions stay).  The row count is observed during the
        write and kept in :attr:`last_counts`.  ``written_at`` (UTC if it names
        no zone) dates the version, by default now.
        """
        self._check_layer(layer)
        obs = Observation(f"{layer}.{table}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
            if dynamic_partitions:
                writer = writer.option("partitionOverwriteMode", "dynamic")
        path = self.path(layer, table)
        if not dynamic_partitions:
            path = f"{path}/{uuid.uuid4().hex}"
        writer.format(self.fmt).save(path)
        if not dynamic_partitions:
            entry = self.spark.createDataFrame([(_nanoseconds(written_at), path)], ENTRY_SCHEMA)
            self.written.add(path)
            write_entry(entry, f"{self.path(layer, table)}/_published")
        self.last_counts[f"{layer}.{table}"] = int(obs.get.get("rows", 0))
        self.last_paths[f"{layer}.{table}"] = path
        return self.spark.read.format(self.fmt).load(path)

    def publish(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """:meth:`overwrite` a table and register it, so that SQL reads it as ``<layer>.<table>``."""
        written = self.overwrite(df, layer, table)
        register_table(self.spark, layer, table, self.last_paths[f"{layer}.{table}"], self.fmt)
        return written

    def append(self, df: DataFrame, layer: str, table: str) -> int:
        """Append rows to a table (one atomic job commit); returns the rows written."""
        self._check_layer(layer)
        obs = Observation(f"{layer}.{table}.append")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format(self.fmt).save(self.path(layer, table))
        return int(obs.get.get("rows", 0))

    @staticmethod
    def _check_layer(layer: str) -> None:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")


def publish_mart(lake: Lakehouse, df: DataFrame, table: str, description: str = "", ts=None) -> dict:
    """Stamp ``_gold_ts``, replace ``gold.<table>`` and report what was written.

    Returns ``{"table", "rows", "description"}``; the row count is observed
    during the write.
    """
    value = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    lake.publish(df.withColumn("_gold_ts", value), "gold", table)
    return {"table": f"gold.{table}", "rows": lake.last_counts[f"gold.{table}"], "description": description}


BUCKET = "_bucket"


def key_bucket(key_cols: list[str], buckets: int):
    """The hash bucket of a key, as used to lay out mergeable tables."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")


def merge_bucketed(lake: Lakehouse, layer: str, table: str, incoming: DataFrame, key_cols: list[str], merge, buckets: int = 64) -> DataFrame:
    """Merge ``incoming`` into a table laid out by key bucket, rewriting only touched buckets.

    ``merge(current_rows_or_None, incoming_rows)`` returns the new rows of the
    touched buckets; both inputs carry the ``_bucket`` column and so must the
    result.  Current rows are read only from the touched buckets (partition
    pruning), the result is checkpointed, and a dynamic partition overwrite
    replaces just those buckets.  Returns the whole table without ``_bucket``.
    The bucket count is part of a table's layout: keep it fixed for a table
    and size it so a bucket holds on the order of a gigabyte.
    """
    inc = incoming.withColumn(BUCKET, key_bucket(key_cols, buckets))
    current = None
    if lake.exists(layer, table):
        touched = [r[0] for r in inc.select(BUCKET).distinct().collect()]
        current = lake.read(layer, table).filter(F.col(BUCKET).isin(touched))
    # rows of a bucket stay together up to the advisory partition size; larger buckets get several tasks
    merged = merge(current, inc).hint("rebalance", BUCKET)
    ensure_checkpoint_dir(lake.spark)
    lake.overwrite(merged.checkpoint(eager=True), layer, table, partition_by=[BUCKET], dynamic_partitions=True)
    return lake.read(layer, table).drop(BUCKET)
