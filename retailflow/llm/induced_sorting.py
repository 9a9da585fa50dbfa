"""Suffix arrays of texts larger than memory, with the prefixes that neighbours have in common.

Suffixes are sorted by induction.  Those that start where the text begins to rise
are few; their stretches get names, and the text of names is sorted by the same
function.  From their order follows that of all falling suffixes, and from these
that of all rising ones: whenever a suffix is taken from a priority queue, the one
that starts a symbol earlier enters it behind all that came before.  The queue is
cut into buckets by symbol and keeps them on disk once they exceed its memory.  So
a bucket is read and written in order, and whole pieces of it are taken at a time.

A suffix that enters the queue also stands for a common prefix: it shares one
symbol more with its new neighbour than the suffixes that brought them in.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

#: Tuples (16 bytes each) that a queue keeps in memory, and those it takes at once.
QUEUE_ROWS = 8 << 20
PIECE_ROWS = 1 << 20
#: Arrays above this size are files mapped into memory.
ARRAY_BYTES = 128 << 20
ORDER_BITS = 31
ORDER = (1 << ORDER_BITS) - 1


class Scratch(tempfile.TemporaryDirectory):
    """Disk space of one task, gone when the task ends."""

    def __enter__(self) -> Scratch:
        return self

    def new_file(self) -> str:
        handle, path = tempfile.mkstemp(dir=self.name)
        os.close(handle)
        return path

    def array(self, size: int, dtype) -> np.ndarray:
        """An array to fill, on disk if it is large."""
        if size * np.dtype(dtype).itemsize <= ARRAY_BYTES:
            return np.empty(size, dtype)
        return np.memmap(self.new_file(), dtype, "w+", shape=(size,))


class DiskQueue:
    """Tuples ``(key, position)`` by ascending key, for keys that never enter below one already taken.

    A key is a symbol, whether the suffix was given or induced, and the order of
    entry.  With few symbols a bucket holds one symbol's tuples of one kind, which
    then are in order as they come; with many it holds a range and is sorted.
    """

    def __init__(self, scratch: Scratch, symbols: int, rows: int, memory: int = QUEUE_ROWS):
        self.scratch, self.memory, self.held = scratch, memory, 0
        self.exact = symbols <= 1024
        self.shift = ORDER_BITS
        if not self.exact:
            ranges = max(1, min(4096, int(rows**0.5 / 2)))
            self.shift += 1 + max(0, (symbols // ranges).bit_length())
        self.buckets = (((symbols + 1) << (ORDER_BITS + 1)) >> self.shift) + 1
        self.parts: list[list[np.ndarray]] = [[] for _ in range(self.buckets)]
        self.spilled: dict[int, list] = {}  # file and bytes read of it, by bucket

    def push(self, rows: np.ndarray) -> None:
        """Add tuples whose order fields ascend."""
        if not len(rows):
            return
        bucket = (rows[:, 0] >> self.shift).astype(np.uint16 if self.buckets < 1 << 16 else np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        rows, bucket = rows[by_bucket], bucket[by_bucket]
        cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(rows)]
        for a, b in zip(cuts, cuts[1:]):
            self.parts[bucket[a]].append(rows[a:b])
        self.held += len(rows)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        for bucket, parts in enumerate(self.parts):
            if parts:
                if bucket not in self.spilled:
                    self.spilled[bucket] = [self.scratch.new_file(), 0]
                with open(self.spilled[bucket][0], "ab") as file:
                    for part in parts:
                        part.tofile(file)
                self.parts[bucket] = []
        self.held = 0

    def take(self, bucket: int) -> np.ndarray:
        """The next piece of a bucket, oldest tuples first, or all of an unordered one; empty if nothing is left for now."""
        stored = []
        if bucket in self.spilled:
            path, done = self.spilled[bucket]
            left = os.path.getsize(path) - done
            if left:
                size = min(left, PIECE_ROWS * 16) if self.exact else left
                self.spilled[bucket][1] += size
                stored = [np.fromfile(path, np.int64, size // 8, offset=done).reshape(-1, 2)]
                if self.exact:
                    return stored[0]
        parts, self.parts[bucket] = self.parts[bucket], []
        self.held -= sum(map(len, parts))
        return np.concatenate([*stored, *parts]) if stored or parts else np.empty((0, 2), np.int64)


def rising(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than the next one; the last, a unique smallest symbol, counts as rising."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    up = text[changes] < text[changes + 1]
    out = np.ones(len(text), bool)
    out[:-1] = np.repeat(up, np.diff(changes, prepend=-1))
    return out


def names_of(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For the stretch from each start to the next one, that included: how many stretches are smaller.

    A stretch that begins another one is the larger of the two.
    """
    symbols = 4 if text.dtype.itemsize <= 2 else 2
    bits, ends = 64 // symbols, np.append(starts[1:], starts[-1])
    beyond = np.uint64((1 << bits) - 1)
    names, active, offset = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(active):
        word = np.zeros(len(active), np.uint64)
        for i in range(offset, offset + symbols):
            at = starts[active] + i
            inside = at <= ends[active]
            word = (word << np.uint64(bits)) | np.where(inside, text[np.where(inside, at, 0)].astype(np.uint64), beyond)
        offset += symbols
        order = np.lexsort((word, names[active])) if offset > symbols else np.argsort(word, kind="stable")
        active, word = active[order], word[order]
        name = names[active]
        first_of_name = np.concatenate(([True], name[1:] != name[:-1]))
        first = first_of_name | np.concatenate(([True], word[1:] != word[:-1]))
        at, heads = np.arange(len(active)), np.flatnonzero(first)
        sizes = np.diff(heads, append=len(active))
        names[active] = name + np.repeat(heads, sizes) - np.maximum.accumulate(np.where(first_of_name, at, 0))
        active = active[(np.repeat(sizes, sizes) > 1) & (starts[active] + offset <= ends[active] + 1)]
    return names


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Equal symbols at the start of the suffixes ``a`` and ``b``, up to ``limit``."""
    common, active = np.zeros(len(a), np.uint8), np.arange(len(a))
    for i in range(limit):
        active = active[(a[active] + i < len(text)) & (b[active] + i < len(text))]
        active = active[text[a[active] + i] == text[b[active] + i]]
        if not len(active):
            break
        common[active] = i + 1
    return common


def induce(text: np.ndarray, top: int, seeds: np.ndarray, shared: np.ndarray | None, limit: int, size: int, scratch: Scratch, memory: int):
    """Sort the given suffixes and all that follow from them by going back a symbol at a time.

    ``seeds`` are in order and ``shared`` holds what each has in common with the
    one before.  A symbol is induced if it is at least the one after it, or
    greater than that of a seed.  Returns positions, whether each was induced,
    and, if ``shared`` is given, what it has in common with the one before.
    """
    queue = DiskQueue(scratch, top, size, memory)
    for a in range(0, len(seeds), PIECE_ROWS):
        part = np.asarray(seeds[a : a + PIECE_ROWS], np.int64)
        queue.push(np.stack(((text[part].astype(np.int64) << 1 | 1) << ORDER_BITS | np.arange(a, a + len(part)), part), axis=1))
    positions, induced = scratch.array(size, np.int64), scratch.array(size, bool)
    common = None if shared is None else scratch.array(size, np.uint8)
    rank, last = 0, (-1, -1)  # the bucket and source of the tuple taken last
    for bucket in range(queue.buckets):
        rest = np.empty((0, 2), np.int64)
        while True:
            rows = queue.take(bucket)
            if not queue.exact and len(rest):
                rows = np.concatenate((rest, rows))
            if not len(rows):
                break
            if queue.exact:  # one symbol and kind, so nothing induced comes before any of them
                key, at, given, symbol = rows[:, 0], rows[:, 1], bucket & 1, bucket >> 1
                before = text[at - 1]
                new = np.flatnonzero((before >= symbol + given) & (at > 0))
            else:  # stop before the first tuple that an induced one precedes
                rows = rows[np.argsort(rows[:, 0], kind="stable")]
                key, at = rows[:, 0], rows[:, 1]
                given, before = (key >> ORDER_BITS) & 1, text[at - 1].astype(np.int64)
                follows = (before >= (key >> (ORDER_BITS + 1)) + given) & (at > 0)
                entry = np.where(follows, before << (ORDER_BITS + 1) | np.arange(rank, rank + len(rows)), np.iinfo(np.int64).max)
                late = key[1:] > np.minimum.accumulate(entry)[:-1]
                stop = int(late.argmax()) + 1 if late.any() else len(rows)
                rest, rows, key, at, given, before = rows[stop:], rows[:stop], key[:stop], at[:stop], given[:stop], before[:stop]
                new = np.flatnonzero(follows[:stop])
            end = rank + len(rows)
            positions[rank:end], induced[rank:end] = at, given == 0
            if common is not None:
                source = key & ORDER
                if bucket & 1:
                    common[rank:end] = shared[source]
                    if last[0] == bucket - 1:
                        common[rank] = common_prefix(text, positions[rank - 1 : rank], at[:1], limit)[0]
                    elif last[0] != bucket:
                        common[rank] = 0
                else:
                    starts = np.concatenate(([last[1] + 1 if last[0] == bucket else source[0]], source[:-1] + 1))
                    least = np.minimum.reduceat(common[: source[-1] + 1], starts)
                    common[rank:end] = np.minimum(least, limit - 1) + 1
                    if last[0] != bucket:
                        common[rank] = 0
                last = (bucket, int(source[-1]))
            follow = np.empty((len(new), 2), np.int64)
            follow[:, 0], follow[:, 1] = before[new].astype(np.int64) << (ORDER_BITS + 1) | (new + rank), at[new] - 1
            queue.push(follow)
            rank = end
    return positions[:rank], induced[:rank], None if common is None else common[:rank]


def suffix_order(text: np.ndarray, limit: int = 0, memory: int = QUEUE_ROWS, scratch: Scratch | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """All suffixes but the last in descending order, and the symbols each shares with the one before, counted up to ``limit``.

    ``text`` ends with a 0 that occurs nowhere else.  Common prefixes need fewer than 1,024 symbols and are left out with a limit of 0.
    """
    if scratch is None:
        with Scratch() as scratch:
            order, common = suffix_order(text, limit, memory, scratch)
            return np.array(order), None if common is None else np.array(common)
    top = int(text.max())
    up = rising(text)
    valleys = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    if not len(valleys):  # a text that never falls is its last symbol alone
        return np.empty(0, np.int64), np.empty(0, np.uint8) if limit else None
    names = names_of(text, valleys)
    if len(np.unique(names)) == len(names):
        seeds = valleys[np.argsort(names)]
    else:
        small = names.astype(np.uint32)
        order, _ = suffix_order(small, 0, memory, scratch)
        seeds = valleys[np.append(order, len(valleys) - 1)[::-1]]
    shared = None
    if limit:
        shared = np.append(np.uint8(0), common_prefix(text, seeds[:-1], seeds[1:], limit))
    falls = int(len(text) - up.sum())
    found, induced, common = induce(text, top, seeds, shared, limit, falls + len(seeds), scratch, memory)
    falling = found[induced][::-1]
    if limit:
        shared = np.append(np.uint8(0), common[induced][:0:-1])
    mirrored = (top - text.astype(np.int64)).astype(text.dtype)
    order, _, common = induce(mirrored, top, falling, shared, limit, len(text) - 1, scratch, memory)
    return order, common
