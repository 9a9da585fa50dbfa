"""Turn counted rows back into that many physical rows, skew-safely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def replicate_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (0 or less emits nothing).

    A row standing for millions of copies is first split into chunks of at most
    ``chunk`` copies, which are spread over tasks by row and chunk number, so
    one huge count never lands on a single task.  ``count_col`` is dropped.
    """
    n = F.col(count_col)
    chunks = df.filter(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / chunk).cast("long")))
    )
    sized = chunks.withColumn(
        "__copies", F.least(F.lit(chunk).cast("long"), n.cast("long") - F.col("__chunk") * chunk)
    )
    spread = sized.repartition(F.xxhash64(*df.columns), "__chunk")
    out = spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    return out.drop(count_col, "__chunk", "__copies", "__copy")
