"""Generic relational operators used across the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.cleaning import first_per_key
from retailflow.operators.running import running_total
from retailflow.sources.lake import ensure_checkpoint_dir

ROWS_PER_TASK = 500_000
BROADCAST_ROWS = 500_000
UNSORTED_PARTITIONS = 200  # Spark's default for spark.shuffle.sort.bypassMergeThreshold


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; inputs with different column sets fail."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def enrich(df: DataFrame, joins: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Apply single-key ``USING`` joins in order: ``[(other, key, how), ...]``.

    Join strategies are left to the optimizer: small sides are broadcast once
    their measured size is under the threshold, large ones sort-merge joined
    with skewed partitions split at run time.
    """
    for other, key, how in joins:
        df = df.join(other, key, how)
    return df


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key, the first under ``order_by``."""
    return first_per_key(df, keys, order_by)


def broadcast_if_small(df: DataFrame, row_bytes: Column | None = None, max_bytes: int = 32 << 20) -> DataFrame:
    """Write ``df`` to a checkpoint, measure it, and mark it for broadcast if it is small enough.

    Joined to a large table it then saves that table's shuffle; beyond
    ``max_bytes`` the optimizer joins by shuffle as usual.  ``row_bytes``
    estimates a row's size, by default 100 bytes.
    """
    ensure_checkpoint_dir(df.sparkSession)
    written = df.checkpoint()
    size = written.agg(F.sum(F.lit(100) if row_bytes is None else row_bytes).alias("size")).first()["size"] or 0
    return F.broadcast(written) if size <= max_bytes else written


def broadcast_up_to(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension for broadcast if it has no more than ``rows`` rows, whatever its files take on disk."""
    return F.broadcast(df) if df.count() <= rows else df


def spread_by(df: DataFrame, key: str | Column, rows_per_task: int = ROWS_PER_TASK, most_rows_per_task: int | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``key``, with about ``rows_per_task`` rows in each partition.

    Narrow rows shrink to a few bytes in a shuffle.  Partitions that adaptive
    execution merges by their shuffled size then hold millions of rows, which
    take dozens of times that size where they are sorted or grouped.

    With ``most_rows_per_task`` partitions may grow up to that size before there
    are more than ``UNSORTED_PARTITIONS`` of them.  Tasks that send rows to more
    partitions sort all they have read in memory, and a small file can hold tens
    of millions of narrow rows.
    """
    rows = df.count()
    tasks = -(-rows // rows_per_task)
    if most_rows_per_task:
        tasks = max(min(tasks, UNSORTED_PARTITIONS), -(-rows // most_rows_per_task))
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, tasks), key)


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``by`` (which should end with tie-breaking keys).

    Planned as a per-partition top-k and one merge, never a global sort.
    """
    return df.orderBy(*by).limit(k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """A few rows for a quick look; ordered (and so repeatable) when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one DataFrame ``(table_name, rows)``."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    return union_sources(*parts)


def dense_index(df: DataFrame, col: str, index_col: str = "index") -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, … in ascending order, without the driver.

    ``col`` is numeric.  Values are counted per range and continued inside each
    range, so an index depends on the values alone.  Returns ``(col, index_col)``.
    """
    values = df.select(col).distinct().withColumn("__one", F.lit(1))
    return running_total(values, col, "__one", index_col).select(col, index_col)
