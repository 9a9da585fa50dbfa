"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles.  Two fingerprints differing in at most ``d`` bits are linked, and
linked texts form groups.

The 64 bits are cut into ``SEGMENTS`` pieces on a ring.  If two fingerprints
differ in at most ``d`` bits, then some piece starts a chain whose first ``l``
pieces differ in at most ``d * l / SEGMENTS`` bits, for every ``l``.  So that
piece is equal, and so are enough of the next ones: fingerprints meet only
under such sets of equal pieces, and a pair is dropped as soon as its chain
leaves the budget.  The last step of a chain is the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.components import connected_components
from retailflow.sources.lake import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 7
SEED = 42
ALL = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are separated by ASCII white space and A-Z are lowered.  Fewer words
    than a shingle make one shingle; a null text or one without words gives 0.
    """
    import xxhash

    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for part in np.split(hashes, range(100_000, len(hashes), 100_000))
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as the signed long of the same bits."""

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def segment_masks(segments: int = SEGMENTS) -> list[int]:
    """The 64 bits cut into neighbouring pieces of almost equal width."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [((1 << b) - (1 << a)) & ALL for a, b in zip(cuts, cuts[1:])]


def chain_budgets(max_bits: int, segments: int = SEGMENTS) -> list[int]:
    """Most differing bits in the first 1, 2, … pieces of a chain that must exist."""
    return [max_bits * length // segments for length in range(1, segments + 1)]


def chain_keys(max_bits: int, segments: int = SEGMENTS) -> list[tuple[int, int]]:
    """(first piece, mask of equal pieces) such that every chain within budget keeps one of them equal.

    The pieces are looked for among the first ones of a chain, as many as leave
    the most of them equal, and any set that holds another one is left out.
    """
    budgets, masks = chain_budgets(max_bits, segments), segment_masks(segments)
    span = max(range(1, segments + 1), key=lambda n: (n - budgets[n - 1], -n))
    equal = span - budgets[span - 1]
    keys = []
    for start in range(segments):
        for rest in combinations(range(1, span), equal - 1):
            chosen = {0, *rest}
            if all(length - len(chosen & set(range(length))) <= budgets[length - 1] for length in range(1, span + 1)):
                keys.append((start, sum(masks[(start + i) % segments] for i in chosen)))
    return keys


def links_within(group: np.ndarray, start: int, max_bits: int, segments: int = SEGMENTS) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a group connected by chains from piece ``start``.

    Every fingerprint is linked once, to the one that reached it, so a group of
    copies gives as many links as members, and those reached aren't compared again.
    """
    masks, budgets = segment_masks(segments), chain_budgets(max_bits, segments)
    chain = [np.uint64(sum(masks[(start + i) % segments] for i in range(n + 1))) for n in range(segments)]
    left, links = group, []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.arange(len(left))
            for mask, budget in zip(chain, budgets):
                near = near[np.bitwise_count((left[near] ^ node) & mask) <= budget]
                if not len(near):
                    break
            else:
                found, left = left[near], np.delete(left, near)
                reached.extend(found)
                links += [(int(node), int(f)) for f in found]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """``src, dst`` links that connect the distinct fingerprints of column ``fp`` as all close pairs would.

    A task holds the fingerprints that share a key, eight bytes each; more
    ``segments`` make keys longer and groups smaller, at more keys a fingerprint.
    """
    if not 0 <= max_bits < segments <= 64:
        raise ValueError("segments must be more than max_bits, 64 at most")
    keys = chain_keys(max_bits, segments)
    signed = [m - (1 << 64) if m >> 63 else m for _, m in keys]
    keyed = prints.select(F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("k", "bits"), "fp")
    grouped = keyed.repartition("k", "bits").sortWithinPartitions("k", "bits", "fp")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(k, bits, fp):
            """Links of the groups that are complete."""
            edges = np.flatnonzero((np.diff(k) != 0) | (np.diff(bits) != 0)) + 1
            starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(k)]))
            out = []
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                out += links_within(fp[a:b], keys[k[a]][0], max_bits, segments)
            pairs = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

        open_rows = []  # of the last group, which may go on in the next batch
        for batch in batches:
            k, bits, fp = (batch.column(i).to_numpy() for i in range(3))
            if not len(k):
                continue
            fp = fp.view(np.uint64)
            if open_rows and (k[-1], bits[-1]) == (open_rows[-1][0][-1], open_rows[-1][1][-1]):
                open_rows.append((k, bits, fp))
                continue
            cut = np.flatnonzero((k != k[-1]) | (bits != bits[-1]))
            cut = cut[-1] + 1 if len(cut) else 0
            done = [*open_rows, (k[:cut], bits[:cut], fp[:cut])]
            yield found(*map(np.concatenate, zip(*done)))
            open_rows = [(k[cut:], bits[cut:], fp[cut:])]
        if open_rows:
            yield found(*map(np.concatenate, zip(*open_rows)))

    return grouped.mapInArrow(links, "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of the group, reached by any number of
    links.  Texts without words share fingerprint 0 and link like any other.
    Equal fingerprints are compared once.  Rows without an id get a group but
    never name it; a group of such rows only has a null ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(classes, max_bits))
    labelled = classes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
