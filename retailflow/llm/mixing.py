"""Interleave documents of several sources to target weights.

Each source is cut into blocks, and the mixture into slots of one block.  Were
blocks divisible, every slot would be shared out by the weights of the sources
that still have documents; from the moment one runs out, those left share by
their own weights.  A block may start in the slot where that ideal mixture
begins it and is due by the slot where it ends it; every slot goes to the
released block with the earliest deadline.  All deadlines can be met this way,
so at any slot each source is less than one block away from its share, and all
documents are used, each once.

The plan takes a few steps per block on the driver, none per document.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.relational import broadcast_if_small
from retailflow.operators.running import running_total

BLOCK_ROWS = 64
#: Blocks of a source whose slots are kept in one row of the plan.
ROUND_BLOCKS = 1000
#: Times this close to a slot's edge are taken to be on it.
ROUNDING = 1e-6


def source_weight(weights: Mapping[str, float] | None) -> Column:
    """A source's weight: as given, or the square root of its rows.

    The square root lets small sources count for more than their size.  A
    source that ``weights`` doesn't name gets the smallest weight in it.
    """
    if not weights:
        return F.sqrt("rows")
    if min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(named[F.col("source").cast("string")], F.lit(float(min(weights.values()))))


def served_slots(blocks: Sequence[int], weights: Sequence[float]) -> list[array]:
    """The slots of each source's blocks, in order.

    With ``v`` as the blocks served per unit of weight, the ideal mixture has
    reached slot ``sum(min(weight * v, blocks))``, which is linear between the
    points where sources run out.
    """
    weight, size = np.array(weights, np.float64), np.array(blocks, np.float64)
    ends = np.unique(np.append(size / weight, 0.0))
    order = np.argsort(size / weight, kind="stable")
    gone = np.searchsorted((size / weight)[order], ends, side="right")
    spent = np.append(0.0, np.cumsum(size[order]))[gone]
    rates = weight.sum() - np.append(0.0, np.cumsum(weight[order]))[gone]
    reached = spent + np.maximum(rates, 0) * ends

    def times(i: int, first: int) -> np.ndarray:
        """When the ideal mixture has served ``first`` and more blocks of source ``i``."""
        return np.interp(np.arange(first, min(first + ROUND_BLOCKS, blocks[i]) + 1) / weight[i], ends, reached)

    def windows(i: int):
        for first in range(0, blocks[i], ROUND_BLOCKS):
            at = times(i, first)
            yield from zip(np.floor(at[:-1] + ROUNDING).astype(np.int64).tolist(), np.ceil(at[1:] - ROUNDING).astype(np.int64).tolist())

    left, slots = [windows(i) for i in range(len(blocks))], [array("q") for _ in blocks]
    waiting, ready = [(*next(w), i) for i, w in enumerate(left)], []
    heapq.heapify(waiting)
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, due, i = heapq.heappop(waiting)
            heapq.heappush(ready, (due, i))
        _, i = heapq.heappop(ready)
        slots[i].append(slot)
        if following := next(left[i], None):
            heapq.heappush(waiting, (*following, i))
    return slots


def slot_plan(docs: DataFrame, weights: Mapping[str, float] | None, block_rows: int, round_blocks: int) -> DataFrame:
    """``planned, part, slots``: the slots of ``round_blocks`` blocks of a source in each row.

    One row for each source comes to the driver, so their number should stay in the thousands.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).withColumn("weight", source_weight(weights).cast("double"))
    sources = sizes.orderBy("source").collect()
    slots = served_slots([-(-s["rows"] // block_rows) for s in sources], [s["weight"] for s in sources])
    rows = [
        (source["source"], at // round_blocks, taken[at : at + round_blocks].tolist())
        for source, taken in zip(sources, slots) for at in range(0, len(taken), round_blocks)
    ]
    schema = T.StructType([T.StructField("planned", docs.schema["source"].dataType), T.StructField("part", T.LongType()), T.StructField("slots", T.ArrayType(T.LongType()))])
    return docs.sparkSession.createDataFrame(rows, schema)


def interleave_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
    round_blocks: int = ROUND_BLOCKS,
) -> DataFrame:
    """``doc, source, position``: every row as a struct, and its place in the mixture.

    Inside a source documents come in the order of a hash of their id, so
    neighbours in the input don't stay together.  Positions are unique and
    rise with the slots; the short last block of a source leaves a gap.  Rows
    without a source count as a source; rows that share an id come in any order.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(source_col).alias("source"),
        F.xxhash64(id_col).alias("shuffled"), F.lit(1).alias("one"),
    )
    numbered = running_total(rows, "shuffled", "one", "index", ["source"]).withColumn("block", F.floor(F.col("index") / block_rows))
    plan = broadcast_if_small(slot_plan(rows, weights, block_rows, round_blocks), F.size("slots") * 8 + 100)
    same = F.col("source").eqNullSafe(F.col("planned")) & (F.floor(F.col("block") / round_blocks) == F.col("part"))
    slot = F.col("slots")[(F.col("block") % round_blocks).cast("int")]
    return numbered.join(plan, same).select("doc", "source", (slot * block_rows + F.col("index") % block_rows).alias("position"))
