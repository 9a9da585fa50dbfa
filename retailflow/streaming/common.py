"""Shared pieces of the streaming jobs: drop folders, triggers and batch state.

Streams read Parquet drops from a folder with a declared schema.  Every job is
run with ``trigger(availableNow=True)``: it processes whatever has landed and
stops, resuming from its checkpoint the next time.  Restarting between
batches is therefore the normal way these jobs run.  A batch may hold many
loads when a job has fallen behind; rows are told apart by their load time, so
results don't depend on how loads were dealt to batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from retailflow.operators.cleaning import min_struct_per_key


def read_drops(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A stream over the Parquet drops landing anywhere under ``folder``."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (progress kept in ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A batch read of ``path``, or an empty frame of ``schema`` when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class BatchVersions:
    """Small state tables written once per micro-batch, keyed by batch id.

    ``write`` replaces the version of one batch (a replayed batch rewrites the
    same version, so replays are idempotent).  A version counts once its
    ``meta`` table is written, which is done last.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, batch_id: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/b={batch_id}")

    def latest_before(self, batch_id: int) -> int | None:
        try:
            meta = self.spark.read.parquet(f"{self.root}/meta")
        except AnalysisException:
            return None
        row = meta.filter(F.col("b") < batch_id).agg(F.max("b").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def read(self, version: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/b={version}")

    def read_until(self, version: int | None, name: str) -> DataFrame | None:
        """All versions up to ``version`` together, for tables to which every batch adds rows."""
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}").filter(F.col("b") <= version).drop("b")

    def complete(self, batch_id: int) -> None:
        """Make version ``batch_id`` count."""
        self.write(batch_id, "meta", self.spark.createDataFrame([(batch_id,)], "batch bigint"))


def write_new_keys(
    batch: DataFrame, batch_id: int, state: BatchVersions, keys: list[str], order_cols: list[str], payload: list[str],
    path: str | None = None, few: bool = False,
) -> DataFrame:
    """Write the keys of ``batch`` that no earlier batch held to ``path/b=<batch_id>``; returns what was written.

    Each key comes with its smallest ``(order_cols…)`` copy.  The keys of all
    earlier batches are tables in ``state``, compared with the new ones in one
    sorted join, which needs no memory for keys that the batch doesn't hold.
    A batch of ``few`` rows is sent to the earlier keys instead, which are then
    only read.  Without ``path`` the rows are written once, into ``state``.
    A repeated batch leaves its own earlier attempt out of account.
    """
    spark = state.spark
    others = [c for c in payload if c not in keys]
    new = min_struct_per_key(batch, keys, order_cols, others) if order_cols or others else batch.select(*keys).distinct()
    seen = state.read_until(state.latest_before(batch_id), "keys")
    if seen is not None:
        earlier = seen.select(*[F.col(k).alias(f"__seen_{i}") for i, k in enumerate(keys)])
        same = [F.col(k).eqNullSafe(F.col(f"__seen_{i}")) for i, k in enumerate(keys)]
        if few:
            earlier = earlier.join(F.broadcast(batch.select(*keys)), same, "left_semi")
        new = new.join(earlier, same, "left_anti")
    new = new.select(*payload)
    if path is None:
        state.write(batch_id, "keys", new)
        return spark.read.schema(new.schema).parquet(f"{state.root}/keys/b={batch_id}")
    new.write.mode("overwrite").parquet(f"{path}/b={batch_id}")
    written = spark.read.schema(new.schema).parquet(f"{path}/b={batch_id}")
    state.write(batch_id, "keys", written.select(*keys))
    return written
