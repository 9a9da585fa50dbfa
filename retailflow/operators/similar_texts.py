"""Pairs of nearly equal short texts, found without comparing all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.relational import spread_by
from retailflow.sources.lake import ensure_checkpoint_dir

PIECE_LENGTH = 3
ENTRIES_PER_TASK = 2_000


def pieces_of(text: Column, length: int = PIECE_LENGTH) -> Column:
    """The distinct runs of ``length`` characters; a shorter text is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (length - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))


def similar_pairs(texts: DataFrame, column: str, threshold: float = 0.8) -> DataFrame:
    """All pairs of different texts that share at least ``threshold`` of their pieces: ``a < b`` and ``similarity``.

    Two such texts of ``n`` pieces or more have one in common among their
    ``n - ceil(threshold * n) + 1`` rarest, so they are joined by these alone.
    Their numbers of pieces also differ by no more than the threshold allows,
    and enough pieces must follow the first one in common.  Common pieces thus
    hardly ever meet, and every pair within a piece's group that gets this far
    is verified on all pieces.  A few thousand short texts give millions of
    such pairs, so tasks are cut by the number of texts, not by their size.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    known = texts.filter(F.col(column) != "").select(F.col(column).alias("text")).distinct().withColumn("pieces", pieces_of(F.col("text")))
    spread = known.select("text", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    frequency = spread.groupBy("piece").agg(F.count(F.lit(1)).alias("held"))
    rarest = Window.partitionBy("text").orderBy("held", "piece")
    least_shared = F.ceil(F.col("n") * threshold - 1e-9)
    prefix = spread.join(frequency, "piece").withColumn("place", F.row_number().over(rarest)).filter(F.col("place") <= F.col("n") - least_shared + 1)
    dealt = spread_by(prefix.withColumn("pieces", pieces_of(F.col("text"))).checkpoint(), "piece", ENTRIES_PER_TASK)
    a, b = (dealt.select("piece", *[F.col(c).alias(f"{c}_{x}") for c in ("text", "n", "place", "pieces")]) for x in "ab")
    near = (F.col("n_a") >= F.col("n_b") * threshold - 1e-9) & (F.col("n_b") >= F.col("n_a") * threshold - 1e-9)
    both = F.col("n_a") + F.col("n_b")
    most_shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    enough = most_shared >= both * (threshold / (1 + threshold)) - 1e-9
    met = a.join(b, "piece").filter((F.col("text_a") < F.col("text_b")) & near & enough)
    shared = met.select("text_a", "text_b", both.alias("both"), F.size(F.array_intersect("pieces_a", "pieces_b")).alias("shared"))
    similarity = F.col("shared") / (F.col("both") - F.col("shared"))
    return shared.select(F.col("text_a").alias("a"), F.col("text_b").alias("b"), similarity.alias("similarity")).filter(F.col("similarity") >= threshold).distinct()
