"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 1_000_000


def with_slice(df: DataFrame, order_col: str, slice_col: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add the number of the value range that ``order_col`` falls into.

    The bounds come once from the column's quantiles and are then constants of
    the plan, so a row's slice depends on its value alone: recomputed tasks and
    other partitionings give the same slices.  Rows of one value share a slice;
    aggregate repeated values first where they may be many.  Nulls get a slice
    of their own after all others.
    """
    values = df.select(F.col(order_col).cast("double").alias("v"))
    slices = max(1, -(-values.count() // rows_per_slice))
    shares = [i / slices for i in range(1, slices)]
    bounds = sorted(set(values.approxQuantile("v", shares, 0.1 / slices))) if shares else []
    number = f"{slice_col}_value"
    inner = [b for b in bounds if abs(b) != float("inf")] or [0.0]
    cut = Bucketizer(
        splits=[float("-inf"), *inner, float("inf")],
        inputCol=number, outputCol=slice_col, handleInvalid="keep",
    )
    return cut.transform(df.withColumn(number, F.col(order_col).cast("double"))).drop(number)


def running_total(
    df: DataFrame, order_col: str, value_col: str, total_col: str, group: list[str] | None = None, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add the sum of ``value_col`` over all rows before this one in ``order_col`` order.

    Totals are taken per value range, summed up over the few ranges, and
    continued inside each range, so no task sees more than one range.  With
    ``group`` the totals restart in every group.  ``order_col`` should be
    unique within a group; rows of equal value are taken in any order.
    """
    group = list(group or [])
    part = f"{total_col}_slice"
    sliced = with_slice(df, order_col, part, rows_per_slice)
    per_slice = sliced.groupBy(*group, part).agg(F.sum(value_col).alias("s"))
    ranges = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *[F.col(g).alias(f"{total_col}_g{i}") for i, g in enumerate(group)],
        F.col(part).alias(f"{total_col}_p"),
        F.coalesce(F.sum("s").over(ranges), F.lit(0)).alias(f"{total_col}_before"),
    )
    same = F.col(part) == F.col(f"{total_col}_p")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"{total_col}_g{i}"))
    within = Window.partitionBy(*group, part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = sliced.withColumn(total_col, F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    joined = inside.join(offsets, same).withColumn(total_col, F.col(total_col) + F.col(f"{total_col}_before"))
    return joined.select(*df.columns, total_col)
