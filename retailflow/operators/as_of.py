"""As-of join: each row gets the version of its key that was valid at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.relational import broadcast_if_small

VERSIONS_PER_CHUNK = 1000


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, from_col: str, columns: Sequence[str], chunk: int = VERSIONS_PER_CHUNK
) -> DataFrame:
    """Add ``columns`` and ``from_col`` of the latest version that starts at or before ``time_col``.

    Every row of ``df`` comes back once.  One without a key, a time or an early
    enough version gets nulls.  Of versions that start together the greatest in
    ``columns`` order counts, nulls lowest.

    A key's versions are packed, in order, into chunks that follow each other
    without gaps.  So a row meets one chunk however many versions its key has,
    no version multiplies rows before it is chosen, and the rows aren't sorted
    by time.  If the chunks are small they are broadcast and ``df`` isn't
    shuffled either.
    """
    value = F.struct(F.col(from_col).alias("start"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    in_order = Window.partitionBy("k").orderBy("version")
    known = versions.filter(F.col(key).isNotNull() & F.col(from_col).isNotNull()).select(F.col(key).alias("k"), value.alias("version")).distinct()
    numbered = known.withColumn("chunk", F.floor((F.row_number().over(in_order) - 1) / chunk))
    packed = numbered.groupBy("k", "chunk").agg(F.array_sort(F.collect_list("version")).alias("versions"))
    first = F.col("versions")[0]["start"]
    next_chunk = F.lead(first).over(Window.partitionBy("k").orderBy("chunk"))
    chunks = broadcast_if_small(packed.select("k", "versions", first.alias("since"), next_chunk.alias("until")), F.size("versions") * 100)
    at = F.col(time_col)
    covers = (df[key] == F.col("k")) & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    joined = df.join(chunks, covers, "left").withColumn("version", F.try_element_at(F.filter("versions", lambda v: v["start"] <= at), F.lit(-1)))
    return joined.select(*df.columns, *[F.col(f"version.v{i}").alias(c) for i, c in enumerate(columns)], F.col("version.start").alias(from_col))
