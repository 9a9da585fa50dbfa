"""Remove passages that also stand in an earlier document, byte by byte.

A string of ``LENGTH`` bytes is repeated if it also starts in a document with a
smaller id, and every byte that a repeated string covers goes.

Suffix arrays find such strings, but no single machine could sort a whole corpus.
So texts are first cut where equal strings are bound to be cut alike: neighbouring
strings that hold the same lowest-hashed seed of ``SEED_BYTES`` bytes make a
stretch.  Equal strings lie in stretches of the same seed, wherever they occur.
That leaves little to sort: seeds of one document only are done, and of equal
stretches all but those of the first document are repeated as a whole, so large groups of copies
shrink to one.  What is left, different stretches around the same seed, is dealt
by seed into shards.  Each task sorts the suffixes of a shard on its own disk
(:mod:`retailflow.llm.induced_sorting`), where equal strings become neighbours
that have ``LENGTH`` bytes in common.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.induced_sorting import PIECE_ROWS, Scratch, suffix_order
from retailflow.operators.relational import broadcast_if_small
from retailflow.sources.lake import checkpoint_root

LENGTH = 50
SEED_BYTES = 16
#: Bytes hashed at a time, and bytes of stretches that make a shard.
SLICE_BYTES = 1 << 17
SHARD_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max
#: A place in a document is an offset below a few bits of the text's hash, which keep texts apart that share an id.
OFFSET_BITS = 40
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def seed_hashes(text: np.ndarray, size: int = SEED_BYTES) -> np.ndarray:
    """A hash of the ``size`` bytes, a power of two, from each position of a byte array."""
    hashes = text.astype(np.uint64) + np.uint64(1)
    for step in range(size.bit_length() - 1):
        span, odd = 1 << step, _ODD[step % len(_ODD)]
        hashes = hashes[:-span] * odd + hashes[span:]
        hashes ^= hashes >> np.uint64(29)
    hashes *= _ODD[0]
    return hashes ^ (hashes >> np.uint64(32))


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def slices(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in portions of about ``SLICE_BYTES``: ``(number, offset, bytes)``; slices of a long text overlap by all but a byte of ``LENGTH``."""
    portion, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - LENGTH + 1, 0), SLICE_BYTES):
            part = text[offset : offset + SLICE_BYTES + LENGTH - 1]
            portion.append((number, offset, part))
            size += len(part)
            if size >= SLICE_BYTES:
                yield portion
                portion, size = [], 0
    if portion:
        yield portion


def stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of strings that share their lowest seed: arrays of text number, offset, size, seed and hash of the content."""
    for portion in slices(texts):
        joined = b"".join(part for _, _, part in portion)
        sizes = np.array([len(part) for _, _, part in portion])
        first = np.cumsum(sizes) - sizes
        lowest = lowest_in_window(seed_hashes(np.frombuffer(joined, np.uint8)), LENGTH - SEED_BYTES + 1)
        owner = np.repeat(np.arange(len(portion)), sizes)[: len(lowest)]
        cut = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1])))
        cut[(first + sizes - LENGTH + 1)[:-1]] = True  # where strings would run into the next text
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(lowest)) + LENGTH - 1
        inside = ends <= (first + sizes)[owner[starts]]
        starts, ends, owner = starts[inside], ends[inside], owner[starts[inside]]
        content = np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
        numbers, offsets = np.array([[n, o] for n, o, _ in portion]).T
        yield numbers[owner], offsets[owner] + starts - first[owner], ends - starts, lowest[starts].view(np.int64), content.view(np.int64)


def joined_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and adjacent runs of the same document joined into one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        shift = np.cumsum(np.concatenate(([0], (doc[1:] != doc[:-1]) * (end.max() + 2))))  # documents one after another
        reach = np.maximum.accumulate(end + shift)
        new = np.flatnonzero(np.concatenate(([True], start[1:] + shift[1:] > reach[:-1])))
        doc, start, end = doc[new], start[new], (reach - shift)[np.append(new[1:], len(doc)) - 1]
    return doc, start, end


STRETCH = "seed long, content long, doc long, place long, size long, copy boolean"


def all_stretches(texts: DataFrame) -> DataFrame:
    """:func:`stretches` of all texts, each with its document and its place there.

    Stretches that a smaller document of the same batch has too are known to be
    copies.  They are joined into whole passages, so the more copies a text has,
    the less of it is shuffled.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(stretches(batch.column("text").to_pylist()))
            if not found:
                continue
            number, offset, size, seed, content = (np.concatenate(c) for c in zip(*found))
            docs, marks = batch.column("doc").to_numpy(), batch.column("mark").to_numpy()
            order = np.lexsort((docs[number], content, seed))
            same = (seed[order][1:] == seed[order][:-1]) & (content[order][1:] == content[order][:-1])
            heads = np.flatnonzero(np.concatenate(([True], ~same)))
            copy = np.empty(len(order), bool)
            copy[order] = docs[number[order]] > np.repeat(docs[number[order[heads]]], np.diff(heads, append=len(order)))
            of, start, end = joined_runs(number[copy], offset[copy], (offset + size)[copy])
            rows = [(seed[~copy], content[~copy], docs[number[~copy]], (marks[number] + offset)[~copy], size[~copy], np.zeros((~copy).sum(), bool))]
            rows.append((docs[of], start, docs[of], marks[of] + start, end - start, np.ones(len(of), bool)))
            for columns in rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "content", "doc", "place", "size", "copy"])

    return texts.mapInArrow(cut, STRETCH)


def shared_by_documents(text: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each stretch of a shard, whether ``3 * SEED_BYTES`` bytes in a row also stand in another document's.

    Many stretches have little more than their seed in common, and needn't be
    sorted.  Hashes are compared in portions, so memory doesn't grow with the shard.
    """
    shared, size = np.zeros(len(starts), bool), 3 * SEED_BYTES
    portions = -(-len(text) // (4 * PIECE_ROWS))
    for portion in range(portions):
        found = []
        for a in range(0, len(text) - size + 1, PIECE_ROWS):
            hashes = seed_hashes(text[a : a + PIECE_ROWS + size - 1], 2 * SEED_BYTES)
            hashes = hashes[:-SEED_BYTES] * _ODD[1] + hashes[SEED_BYTES:]
            at = np.flatnonzero(hashes % np.uint64(portions) == portion) if portions > 1 else np.arange(len(hashes))
            found.append((hashes[at], np.searchsorted(starts, at + a, side="right") - 1))
        if found:
            hashes, stretch = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(hashes)
            hashes, stretch = hashes[order], stretch[order]
            heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            differ = np.minimum.reduceat(docs[stretch], heads) < np.maximum.reduceat(docs[stretch], heads)
            shared[stretch[np.repeat(differ, np.diff(heads, append=len(hashes)))]] = True
    return shared


def repeated_in_shard(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, scratch: Scratch) -> np.ndarray:
    """For each position of a shard's text, whether a string starts there that also starts in a smaller document.

    ``text`` holds stretches at ``starts``, with a separator after each and an end mark.
    """
    order, common = suffix_order(text, LENGTH, scratch=scratch)
    repeated = scratch.array(len(text), bool)
    repeated[:] = False
    a = 0
    while a < len(order):
        b = min(a + PIECE_ROWS, len(order))
        while b < len(order) and common[b] >= LENGTH:  # equal strings stay together
            more = np.flatnonzero(common[b : b + PIECE_ROWS] < LENGTH)
            b = b + int(more[0]) if len(more) else min(b + PIECE_ROWS, len(order))
        at, group = order[a:b], np.cumsum(common[a:b] < LENGTH)
        stretch = np.searchsorted(starts, at, side="right") - 1
        whole = at + LENGTH <= starts[stretch] + sizes[stretch]
        at, group, doc = at[whole], group[whole], docs[stretch[whole]]
        if len(at):
            heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            smallest = np.repeat(np.minimum.reduceat(doc, heads), np.diff(heads, append=len(at)))
            repeated[at[doc > smallest]] = True
        a = b
    return repeated


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages among the stretches of a partition: ``doc, place, size``."""
    with Scratch() as scratch:
        path, rows = scratch.new_file(), []
        with open(path, "ab") as file:
            for batch in batches:
                parts = batch.column("passage").to_pylist()
                rows.append(np.stack([batch.column(c).to_numpy() for c in ("doc", "place", "size")]))
                symbols = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(2)
                symbols[np.cumsum(rows[-1][2] + 1) - 1] = 1
                symbols.tofile(file)
            np.zeros(1, np.uint16).tofile(file)
        if not rows:
            return
        docs, places, sizes = np.concatenate(rows, axis=1)
        text, starts = np.memmap(path, np.uint16, "r"), np.cumsum(sizes + 1) - sizes - 1
        shared = shared_by_documents(text, starts, docs)
        text = text[np.append(np.repeat(shared, sizes + 1), True)]
        docs, places, sizes = docs[shared], places[shared], sizes[shared]
        starts = np.cumsum(sizes + 1) - sizes - 1
        repeated = repeated_in_shard(text, starts, sizes, docs, scratch)
        edges = np.flatnonzero(np.diff(repeated.view(np.int8), prepend=0))
        first, last = edges[::2], edges[1::2] - 1  # the end mark never repeats; no string reaches across a separator
        stretch = np.searchsorted(starts, first, side="right") - 1
        columns = [docs[stretch], places[stretch] + first - starts[stretch], last - first + LENGTH]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "place", "size"])


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping and adjacent passages of each document."""
    for batch in batches:
        passages = batch.column("passages")
        start, size = (passages.flatten().field(i).to_numpy() for i in (0, 1))
        number = np.repeat(np.arange(len(batch)), passages.value_lengths().to_numpy())
        number, start, end = joined_runs(number, start, start + size)
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
        cuts = pa.array(np.searchsorted(number, np.arange(len(batch) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("mark"), pa.ListArray.from_arrays(cuts, runs)], ["doc", "mark", "removed"])


def repeated_passages(texts: DataFrame) -> DataFrame:
    """Passages of each document that earlier ones hold too: ``doc, mark, removed``."""
    around, equal = Window.partitionBy("copy", "seed"), Window.partitionBy("copy", "seed", "content")
    judged = all_stretches(texts).select(
        "seed", "doc", "place", "size", (F.col("copy") | (F.col("doc") > F.min("doc").over(equal))).alias("copy"),
        ((F.min("content").over(around) < F.max("content").over(around)) & (F.min("doc").over(around) < F.max("doc").over(around))).alias("unclear"),
    )
    folder = f"{checkpoint_root(texts.sparkSession)}/repeated_text/{uuid.uuid4().hex}"
    judged.filter("copy OR unclear").write.parquet(folder)
    found = texts.sparkSession.read.schema(judged.schema).parquet(folder)

    unclear = found.filter("NOT copy").withColumn("mark", _mark_of("place"))
    passage = F.substring("text", (F.col("place") - F.col("mark") + 1).cast("int"), F.col("size").cast("int"))
    cut = texts.join(unclear, ["doc", "mark"]).select("seed", "doc", "place", "size", passage.alias("passage"))
    shards = max(1, -(-(unclear.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES))
    sorted_out = cut.repartition(int(shards), "seed").mapInArrow(search_shards, "doc long, place long, size long")

    mark = _mark_of("place")
    passages = found.filter("copy").select("doc", "place", "size").union(sorted_out)
    by_text = passages.groupBy("doc", mark.alias("mark")).agg(F.collect_list(F.struct((F.col("place") - mark).alias("start"), "size")).alias("passages"))
    return by_text.mapInArrow(merged, "doc long, mark long, removed array<struct<start: long, end: long>>")


def _mark_of(place: str) -> Column:
    return F.shiftleft(F.shiftright(place, OFFSET_BITS), OFFSET_BITS)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that documents with smaller ids hold too.

    Passages are judged on the input, not on what is left of it, and never across
    documents.  Texts are UTF-8 bytes, so a cut may split a character.  A null text
    is empty, a text shorter than ``LENGTH`` stays whole, a null id counts as
    larger than all others, and rows of equal id take nothing from each other.
    Returns ``<id_col>, n_bytes, removed`` (the runs that go, as ``start, end``) and
    ``kept`` (the bytes that stay); other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    mark = F.shiftleft(F.xxhash64(text).bitwiseAND((1 << 23) - 1), OFFSET_BITS)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), text.alias("text"), mark.alias("mark"))
    found = repeated_passages(rows.select("doc", "mark", "text"))
    small = broadcast_if_small(found, F.size("removed") * 16 + 64)
    size = F.length("text").cast("long")
    judged = rows.join(small, ["doc", "mark"], "left").withColumn("removed", F.coalesce("removed", F.array().cast(found.schema["removed"].dataType)))
    kept = F.expr(
        "CASE WHEN size(removed) = 0 THEN text ELSE unhex(array_join(transform(array_append(transform(removed, r -> r.start), length(text)),"
        " (next, i) -> hex(substring(text, CAST(IF(i = 0, 0, removed[i - 1].end) AS INT) + 1,"
        " CAST(next - IF(i = 0, 0, removed[i - 1].end) AS INT)))), '')) END"
    )
    return judged.select(F.col("id").alias(id_col), size.alias("n_bytes"), "removed", kept.alias("kept"))
