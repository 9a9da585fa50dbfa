"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.sources.lake import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its component.

    Alternates two steps until only stars are left: each node first hands its
    larger neighbours to its smallest neighbour, then joins its smaller
    neighbours to the smallest of them.  The edge table never grows, a long
    chain halves in each pass, and the loop ends only when nothing is left to
    do, whatever the length of a chain.  Each pass is a written checkpoint, so
    lost executors cost one pass at most.

    Repeated and reversed edges are fine, an edge from a node to itself only
    names the node, and one with a null end counts for nothing.  Returns
    ``node, component``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    named = edges.filter(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = named.distinct().checkpoint()
    stars = pairs.filter("u != v")
    while _unsettled(stars):
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        upper = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = upper.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = lower.union(lowest).distinct().checkpoint()
    centres = stars.select(F.col("v").alias("node")).distinct()
    linked = stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        centres.select("node", F.col("node").alias("component"))
    )
    alone = pairs.filter("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    return linked.union(alone.join(linked, "node", "left_anti"))


def _unsettled(stars: DataFrame) -> bool:
    """Whether a node has two smaller neighbours, or a smaller and a larger one."""
    ends = stars.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        stars.select("v", F.lit(0), F.lit(1)).distinct()
    )
    sides = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not sides.filter((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()
