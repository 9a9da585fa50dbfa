"""Which conversations begin alike: a trie of their turns, with what shared beginnings would save.

A prefix is known by its length and a digest of its turns.  Most prefixes belong
to a single conversation, and grouping them would only move rows about.  So all
digests are first counted in a count-min sketch: two rows of cells, in which a
prefix is held at least as often as the lower of its two counts says.  An
estimate of one thus proves that a prefix is nobody else's, and so is everything
after it: those tails become nodes where they are.  Only prefixes that may be
shared are shuffled and grouped exactly.  All that the broadcast sketch keeps of
its cells is whether they were hit again, which bounds it at ``2 * CELLS / 8``
bytes; where prefixes outnumber its cells, more of them are grouped.

Subtree figures need no walk through the trie.  Each node belongs to its smallest
member, so a conversation's own nodes are a stretch at its end, and a sum over
all nodes below one is a sum over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.sources.lake import ensure_checkpoint_dir

#: Cells in each of the sketch's two rows.
CELLS = 1 << 26
PREFIX = ["depth", "digest_a", "digest_b"]
NOTHING = hashlib.sha256(b"").hexdigest()


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one included: ``conv_id``, its length and digest, characters of its last turn, and ``turns``.

    A digest joins the hashes of all turns and their places, so the order of turns counts.
    """
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    spoken = turns.select(
        "conv_id", F.lit(1).alias("spoken"), "turn", *[F.xxhash64(F.lit(seed), *content).alias(f"hash_{seed}") for seed in (1, 2)],
        F.length(content[1]).alias("n_chars"),
    )
    start = conversations.select("conv_id", *[F.lit(0).alias(c) for c in spoken.columns[1:]])
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("spoken", F.col("turn").asc_nulls_first(), "hash_1", "hash_2")
    placed = start.union(spoken).select(
        "*", (F.row_number().over(in_order) - 1).alias("depth"), (F.count(F.lit(1)).over(conversation) - 1).alias("turns")
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    digests = [
        F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "hash_1", "hash_2")).otherwise(0)).over(so_far).alias(name)
        for seed, name in enumerate(PREFIX[1:])
    ]
    return placed.select("conv_id", "turns", "n_chars", "depth", *digests)


def sketch_cells(cells: int) -> list[Column]:
    """A prefix's cell in each row of the sketch, numbered from 1 through both rows."""
    return [F.pmod(F.xxhash64("depth", digest), F.lit(cells)) + (1 + row * cells) for row, digest in enumerate(PREFIX[1:])]


def hit_again(found: DataFrame, cells: int) -> DataFrame:
    """Sketch cells that more than one prefix fell into, as bitmaps of 32,768 cells each: ``bucket, bits``."""
    counts = found.select(F.explode(F.array(*sketch_cells(cells))).alias("cell")).groupBy("cell").count()
    return counts.filter("count > 1").groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )


def maybe_shared(found: DataFrame, cells: int) -> DataFrame:
    """Each conversation's prefixes up to the first that the sketch proves to be its own; the empty one always stays."""
    bitmaps = F.broadcast(hit_again(found, cells))
    screened, hits = found, []
    for row, cell in enumerate(sketch_cells(cells)):
        bits, bucket, place = f"bits_{row}", f"bucket_{row}", F.bitmap_bit_position(cell)
        screened = screened.withColumn(bucket, F.bitmap_bucket_number(cell)).join(
            bitmaps.select(F.col("bucket").alias(bucket), F.col("bits").alias(bits)), bucket, "left"
        )
        byte = F.conv(F.hex(F.substring(F.col(bits), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hits.append(F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 1)
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return screened.withColumn("shared", F.min((F.col("depth") == 0) | (hits[0] & hits[1])).over(so_far)).filter("shared").select(found.columns)


def with_node_facts(shared: DataFrame) -> DataFrame:
    """Add to each prefix its node's owner, members and parent's owner, and what its conversation adds to the figures of the nodes on its way."""
    nodes = shared.groupBy(*PREFIX).agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("turns").alias("reach"))
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("depth")
    own = F.col("owner") == F.col("conv_id")
    joined = shared.join(nodes, PREFIX).withColumns({
        "own": own,
        "saved": F.when(own, (F.col("n_convs") - 1) * F.col("n_chars")).otherwise(0),
        "last": F.lead("depth").over(in_order).isNull(),
        "parent": F.lag("owner").over(in_order),
    })
    tail = F.col("last") & (F.col("depth") < F.col("turns"))  # what follows is this conversation's own
    leaf = tail | (F.col("last") & F.col("own") & (F.col("reach") == F.col("depth")))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *PREFIX, "conv_id", "turns", "owner", "n_convs", "parent", tail.alias("tail"),
        (tail | F.coalesce(F.lead("own").over(in_order), F.lit(False))).cast("long").alias("child"),
        F.max(leaf).over(conversation).cast("long").alias("leaf"),
        (F.sum("saved").over(conversation) - F.coalesce(F.sum("saved").over(before), F.lit(0))).alias("saved"),
    )


def ends_digest(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each prefix, ascending and joined by commas.

    Ids are hashed as they stream by in order, so memory doesn't grow with their number.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in PREFIX], axis=1)
            ids = batch.column("conv_id").cast(pa.string()).to_pylist()
            starts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(ids)])).tolist()
            done = []
            for a, b in zip(starts, starts[1:]):
                if a == b:
                    continue
                key, joined = tuple(keys[a].tolist()), ",".join(ids[a:b]).encode()
                if key == current:
                    state.update(b"," + joined)
                    continue
                if current is not None:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(joined)
            yield _digest_rows(done)
        if current is not None:
            yield _digest_rows([(*current, state.hexdigest())])

    ends = members.filter("depth = turns").select(*PREFIX, "conv_id").repartition(*PREFIX).sortWithinPartitions(*PREFIX, "conv_id")
    return ends.mapInArrow(digest, "depth long, digest_a long, digest_b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*PREFIX, "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one.

    ``turns`` holds ``conv_id, turn, role, text``, and ``conversations`` the
    ``conv_id`` of all conversations where some have no turns.  Turns follow
    ``turn``, nulls first, and those of equal number a fixed order of their
    content.  A null role or text counts as empty, a row without ``conv_id`` as
    none, and a repeated row as a further turn.  Other columns are ignored.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes at or below it), ``saved_tokens`` (characters that needn't be stored
    or computed again at or below it, since members after the first share them)
    and ``ends_sha256`` (over the ids of members that end here).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    turns = turns.filter("conv_id IS NOT NULL")
    ids = (turns if conversations is None else conversations.filter("conv_id IS NOT NULL")).select("conv_id").distinct()
    members = with_node_facts(maybe_shared(prefixes(turns, ids), cells)).checkpoint()
    grouped = members.groupBy(*PREFIX).agg(
        F.first("owner").alias("conv_id"), F.first("parent").alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )
    exact = grouped.join(ends_digest(members), PREFIX, "left").fillna(NOTHING, ["ends_sha256"])
    tails = members.filter("tail").select("conv_id", "turns", "owner", (F.col("depth") + 1).alias("first"), F.explode(F.expr("sequence(depth + 1, turns)")).alias("depth"))
    ends = F.col("depth") == F.col("turns")
    single = tails.select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("first"), F.col("owner")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).alias("n_convs"), (~ends).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(ends, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING).alias("ends_sha256"),
    )
    long = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return exact.select(single.columns).union(single).withColumns({c: F.col(c).cast("long") for c in long})
