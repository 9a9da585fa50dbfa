"""Sampled subword segmentations over a SentencePiece vocabulary, and their decoding.

All ways to cut a text into pieces form a lattice.  Forward filtering sums the
probability of every way to reach a position; backward sampling then draws the
last piece, the one before it, and so on, in proportion to those sums.  Random
numbers are a hash of a seed, the row's key and the position in the text, so a
row is always cut the same way, wherever and however often it is computed.

Pieces of a byte-pair vocabulary carry a rank instead of a probability; they
are weighted by the inverse of their rank to the power ``sharpness``.  As no
piece reaches past the end of a word, each distinct word of a batch is filtered
once and sampled for each of its occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARPNESS = 1.0
SEED = 42
#: Characters handled at a time, to bound a task's memory.
CHUNK_CHARS = 4_000_000
WORD = re.compile(r"\n| *[^ \n]+| +")
SPACE_MARK = "▁"


class Vocabulary:
    """A SentencePiece model's pieces as a trie of sorted edges.

    A space stands for the mark that SentencePiece writes for it.  The mark
    itself, like any character without a piece, is spelled in byte pieces, so
    that decoding gives back exactly the text.
    """

    def __init__(self, model_path: str, sharpness: float = SHARPNESS):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.size = model.get_piece_size()
        self.text = [b""] * self.size
        self.byte_ids = np.zeros(256, np.int32)
        ranks = {}
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.text[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.text[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                ranks[piece.replace(SPACE_MARK, " ")] = i
                self.text[i] = piece.replace(SPACE_MARK, " ").encode()
        if any("\n" in p or " " in p.lstrip(" ") for p in ranks):
            raise ValueError("the vocabulary has pieces that reach past the end of a word")
        self.longest = max(map(len, ranks))
        states, edges, ends = {"": 0}, {}, {}
        for piece, i in ranks.items():
            for n in range(1, len(piece) + 1):
                state = states.setdefault(piece[:n], len(states))
                edges[(states[piece[: n - 1]] << 21) | ord(piece[n - 1])] = state
            ends[state] = i
        self.keys = np.array(sorted(edges), np.int64)
        self.next = np.array([edges[k] for k in sorted(edges)], np.int64)
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        order = np.argsort(np.array([-model.get_score(i) for i in range(self.size)]), kind="stable")
        rank = np.empty(self.size)
        rank[order] = np.arange(1, self.size + 1)
        self.weight = (-sharpness * np.log(rank)).astype(np.float32)

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First node of each length; per node and piece length the piece and the cumulated probability.

        ``words`` come longest first.  Node ``first[n] + k`` stands after the
        ``n``-th character of word ``k``, so nodes of one depth lie together.  A
        character without a piece has ``size`` plus its code point in place of one.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        depth = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")
        first = np.cumsum(alive) - alive
        pieces = np.full((self.longest, int(alive.sum())), -1, np.int32)
        pieces[0, first[depth + 1] + word] = self.size + chars
        at, state = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        for n in range(self.longest):
            keys = (state << 21) | chars[at + n]
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[found] == keys
            at, state = at[hit], self.next[found[hit]]
            whole = self.piece[state] >= 0
            ends = at[whole]
            pieces[n, first[depth[ends] + n + 1] + word[ends]] = self.piece[state[whole]]
            more = depth[at] + n + 1 < lengths[word[at]]
            at, state = at[more], state[more]
        return first, pieces, self._filtered(first, alive, pieces)

    def _filtered(self, first: np.ndarray, alive: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Forward filtering of all words at once, character by character."""
        reach = np.zeros(pieces.shape[1], np.float32)
        chances = np.ones(pieces.shape, np.float32)
        rare = self.weight.min()
        weights = np.concatenate((self.weight, np.array([rare, -np.inf], np.float32)))  # the last one is that of piece -1
        for depth in range(1, len(first)):
            width, words = min(depth, self.longest), alive[depth]
            here = slice(first[depth], first[depth] + words)
            score = weights[np.minimum(pieces[:width, here], self.size)]
            for n in range(width):
                score[n] += reach[first[depth - n - 1] : first[depth - n - 1] + words]
            top = score.max(0)
            share = np.cumsum(np.exp(score - top), 0)
            reach[here] = top + np.log(share[-1])
            chances[: width - 1, here] = share[:-1] / share[-1]
        return chances

    def spell(self, pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in place of characters without a piece; ``lengths`` are the pieces of each text."""
        odd = np.flatnonzero(pieces >= self.size)
        if not len(odd):
            return pieces, lengths
        spelled = [chr(c).encode() for c in (pieces[odd] - self.size).tolist()]
        width = np.ones(len(pieces), np.int64)
        width[odd] = [len(s) for s in spelled]
        out = np.repeat(pieces, width)
        starts = np.cumsum(width) - width
        places = np.repeat(starts[odd], width[odd]) + np.concatenate([np.arange(len(s)) for s in spelled])
        out[places] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        edges = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(lengths)))]
        return out, np.diff(edges)

    def sample(self, texts: list[str], keys: np.ndarray, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts in a row, and how many each text has."""
        per_text = [WORD.findall(f" {t}") if t else [] for t in texts]
        found = pa.array([w for words in per_text for w in words], pa.string()).dictionary_encode()
        if not len(found):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        distinct = found.dictionary.to_pylist()
        longest_first = np.argsort(-np.fromiter(map(len, distinct), np.int64, len(distinct)), kind="stable")
        first, pieces, chances = self.lattice([distinct[i] for i in longest_first.tolist()])
        number = np.empty(len(distinct), np.int64)
        number[longest_first] = np.arange(len(distinct))
        use = found.indices.to_numpy()
        word, left = number[use], np.fromiter(map(len, distinct), np.int64, len(distinct))[use]
        counts = np.fromiter(map(len, per_text), np.int64, len(per_text))
        last = np.cumsum(left)  # position after a word, counted over all texts
        before = np.concatenate(([0], last))[np.cumsum(counts) - counts]
        salt = np.repeat(scrambled(keys.astype(np.uint64) ^ np.uint64(seed)) - before.astype(np.uint64), counts)
        drawn = np.full(int(last[-1]), -1, np.int32)  # a piece stands where its last character does
        place = last - 1
        while len(word):
            dice = (scrambled((salt + place.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.float32)
            node = first[left] + word
            step = drawn_steps(chances, node, dice / np.float32(1 << 24))
            drawn[place] = pieces[step, node]
            left, place = left - step - 1, place - step - 1
            on = np.flatnonzero(left)
            word, left, place, salt = word[on], left[on], place[on], salt[on]
        taken = drawn >= 0
        lengths = np.add.reduceat(np.concatenate((taken, [0])), np.minimum(before, len(taken))) * (counts > 0)
        return self.spell(drawn[taken], lengths)

    def decode(self, pieces: list[int] | np.ndarray) -> str:
        """The text that the pieces spell, without the space put before every text."""
        return b"".join(map(self.text.__getitem__, pieces)).decode()[1:]


def drawn_steps(chances: np.ndarray, node: np.ndarray, dice: np.ndarray) -> np.ndarray:
    """For each node, the first piece length whose cumulated probability is above the dice."""
    step, open_ = np.zeros(len(node), np.int64), np.arange(len(node))
    for chance in chances:
        above = dice >= chance[node]
        open_, node, dice = open_[above], node[above], dice[above]
        if not len(open_):
            break
        step[open_] += 1
    return step


def scrambled(x: np.ndarray) -> np.ndarray:
    """A hash of unsigned 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def vocabulary(model_path: str, sharpness: float = SHARPNESS) -> Vocabulary:
    return Vocabulary(model_path, sharpness)


def sample_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, sharpness: float = SHARPNESS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per document, in the same order: ``id_col``, ``pieces`` (ids), ``restored`` and the columns ``keep``.

    ``restored`` tells that the pieces decode to the very text.  A null text
    gives null in both; an empty one no pieces.  ``model_path`` must be
    readable on every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"), *keep)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(model_path, sharpness)
        for batch in batches:
            sizes = np.cumsum([len(t) if t else 0 for t in batch.column(2).to_pylist()])
            at = 0
            while at < batch.num_rows:
                end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_CHARS))
                part = batch.slice(at, max(1, end - at))
                at += part.num_rows
                texts = part.column(2).to_pylist()
                pieces, lengths = model.sample(texts, part.column(1).to_numpy(), seed)
                edges = np.concatenate(([0], np.cumsum(lengths)))
                flat = pieces.tolist()
                same = [None if t is None else model.decode(flat[a:b]) == t for t, a, b in zip(texts, edges, edges[1:])]
                missing = pa.array([t is None for t in texts])
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(pieces, pa.int32()), mask=missing)
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(same, pa.bool_()), *part.columns[3:]], names=[id_col, "pieces", "restored", *keep])

    id_type = rows.schema["id"].dataType.simpleString()
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[3:])
    return rows.mapInArrow(cut, f"`{id_col}` {id_type}, pieces array<int>, restored boolean{kept}")
