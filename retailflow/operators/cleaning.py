"""Generic cleaning operators: column names and order, one row per key.

Each is a ``DataFrame -> DataFrame`` function usable with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def audit_last(df: DataFrame) -> DataFrame:
    """Business columns first, columns starting with ``_`` last, order kept."""
    business = [c for c in df.columns if not c.startswith("_")]
    audit = [c for c in df.columns if c.startswith("_")]
    return df.select(*business, *audit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by`` (which should be total).

    Written as ``row_number() = 1``; Spark plans it with a per-partition
    ``WindowGroupLimit`` before the shuffle, so a hot key is reduced to one row
    per map partition before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def min_struct_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_cols`` (then payload).

    A hash aggregate over ``min(struct(...))``: partial aggregation runs before
    the shuffle, so every key (however hot) sends one value per map task.
    NULLs in ``order_cols`` sort first, as in ``min`` over structs.
    """
    fields = list(order_cols) + [c for c in payload if c not in order_cols]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("__best"))
    return agg.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])
