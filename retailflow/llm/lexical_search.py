"""The best documents for each query text, ranked by the words they share.

Every document is scored against every query, yet most are never touched.
Documents are read in blocks, and each block gets the posting lists of the
query terms.  A query's short lists are added up at once, term by term, into
one list of partial scores.  That list then takes part, beside the long lists,
in a document-at-a-time search: each list has an upper bound, lists that can't
lift a document into the results on their own name no candidates, and a
candidate is dropped as soon as its remaining bounds don't suffice.  What a
task has found so far sets the score to beat in its next blocks.

Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII;
only A-Z are lowered.  Scores are whole numbers, so equal ones are real ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

RESULTS = 50
#: A query's shortest lists are summed up in advance while they hold at most this share of a block's documents.
SHORT_SHARE = 0.25
#: Queries searched for in one pass over the documents: at most this many, and about this much text.
QUERIES_PER_PASS = 20_000
QUERY_BYTES_PER_PASS = 32 << 20
NO_ID = np.iinfo(np.int64).max

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for a null."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class Queries:
    """Distinct terms of some queries; ``terms[i]`` holds the numbers of query ``ids[i]``'s terms."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: Iterable[Row]) -> Queries:
        """Rows of ``id, text``; rows that share an id make one query with the terms of all."""
        by_id: dict = {}
        for row in rows:
            by_id.setdefault(row["id"], set()).update(terms_of((row["text"] or "").encode()))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*by_id.values())))}
        return cls(list(by_id), vocabulary, [np.array(sorted(vocabulary[t] for t in ts), np.int64) for ts in by_id.values()])


@dataclass
class Weights:
    """What scores take from the whole corpus: documents with terms, their terms, and a weight per query term."""

    documents: int
    length: int
    of_term: np.ndarray


def postings(batch: pa.RecordBatch, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of a batch's documents in terms, and ``term, document, occurrences`` ordered by term and document."""
    texts = batch.column("text").cast(pa.large_binary()).to_pylist()
    lengths, numbers = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        words = terms_of(text)
        lengths[i] = len(words)
        numbers.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
    term = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(texts)), lengths)
    known = term >= 0
    keys, counts = np.unique(term[known] * len(texts) + document[known], return_counts=True)
    return lengths, keys // max(len(texts), 1), keys % max(len(texts), 1), counts


def corpus_weights(docs: DataFrame, vocabulary: dict[bytes, int]) -> Weights:
    """Count all documents once: how many hold each query term, how many have terms, and how many terms in all."""
    n = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n + 2, np.int64)
        for batch in batches:
            lengths, term, _, _ = postings(batch, vocabulary)
            totals[:n] += np.bincount(term, minlength=n)
            totals[n:] += (lengths > 0).sum(), lengths.sum()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["number", "total"])

    sums = docs.mapInArrow(count, "number long, total long").groupBy("number").agg(F.sum("total").alias("total"))
    totals = np.zeros(n + 2, np.int64)
    for row in sums.collect():  # at most one row per query term
        totals[row["number"]] = row["total"]
    documents, length = (int(t) for t in totals[n:])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in totals[:n].tolist()]
    return Weights(documents, length, np.array(weights, np.int64))


class Block:
    """Posting lists of a block of documents, with what each posting adds to a score."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: dict[bytes, int], weights: Weights):
        lengths, term, self.documents, counts = postings(batch, vocabulary)
        self.size = len(lengths)
        penalty = 50 + (50 * lengths * weights.documents) // max(weights.length, 1)
        self.gains = weights.of_term[term] * ((1_000_000_000 * counts) // (1000 * counts + 20 * penalty[self.documents]))
        self.starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of ``least`` or more, and these scores."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        terms = terms[np.argsort(sizes, kind="stable")]
        short = int((np.cumsum(np.sort(sizes)) <= self.size * SHORT_SHARE).sum())
        lists = [(self.documents[a:b], self.gains[a:b]) for a, b in zip(self.starts[terms], self.starts[terms + 1]) if a < b]
        short -= len(terms) - len(lists)
        if short > 1:
            lists = [self._summed(lists[:short]), *lists[short:]]
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds = np.array([gains.max() for _, gains in lists])
        order = np.argsort(bounds, kind="stable")
        below = np.concatenate(([0], np.cumsum(bounds[order])))  # most that the weakest lists add together
        leading = order[int(np.searchsorted(below[1:], least)) :]
        candidate = np.zeros(self.size, bool)
        for i in leading:
            candidate[lists[i][0]] = True
        found = np.flatnonzero(candidate)
        scores = np.zeros(len(found), np.int64)
        for rest, i in zip(below[-2::-1], order[::-1]):
            documents, gains = lists[i]
            at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
            scores += np.where(documents[at] == found, gains[at], 0)
            hopeful = scores + rest >= least
            found, scores = found[hopeful], scores[hopeful]
        return found, scores

    def _summed(self, lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros(self.size, np.int64)
        for documents, gains in lists:
            sums[documents] += gains
        held = np.unique(np.concatenate([documents for documents, _ in lists]))
        return held, sums[held]


def best_per_task(docs: DataFrame, queries: Queries, weights: Weights, results: int) -> DataFrame:
    """The best ``results`` documents for each query among those of each task: ``query, doc_id, score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        for batch in batches:
            block = Block(batch, queries.vocabulary, weights)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for i, terms in enumerate(queries.terms):
                top_ids, top_scores = best[i]
                found, scores = block.search(terms, int(top_scores[-1]) if len(top_scores) == results else 1)
                if len(found):
                    top_ids, top_scores = np.concatenate((top_ids, ids[found])), np.concatenate((top_scores, scores))
                    first = np.lexsort((top_ids, -top_scores))[:results]
                    best[i] = top_ids[first], top_scores[first]
        for i, (top_ids, top_scores) in enumerate(best):
            named = pa.array(top_ids, mask=top_ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top_ids), i)), named, pa.array(top_scores)], ["query", "doc_id", "score"])

    return docs.mapInArrow(search, "query long, doc_id long, score long")


def _passes(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries in portions that fit a task's memory; rows of one id stay together."""
    portion, size, last = [], 0, None
    for row in queries.orderBy("id").toLocalIterator():
        full = len(portion) >= QUERIES_PER_PASS or size > QUERY_BYTES_PER_PASS
        if full and row["id"] != last:
            yield portion
            portion, size = [], 0
        portion.append(row)
        size, last = size + len(row["text"] or ""), row["id"]
    if portion:
        yield portion


def rank_documents(
    docs: DataFrame, queries: DataFrame, results: int = RESULTS, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``results`` highest-scoring documents of each query, fewer if fewer share a term with it.

    A document with ``n`` terms scores, for each distinct term of the query that
    it holds ``tf`` times, ``w * (10**9 * tf // (1000 * tf + 20 * m))``: ``w`` falls
    with the number of documents holding the term, ``m`` grows with ``n``.
    Equal scores are ordered by ascending id, documents without an id last.

    Null and empty texts match nothing, repeated documents are ranked one by
    one, query rows that share an id make one query, and other columns are
    ignored.  Queries are read in portions, each with its own passes over the
    documents.  Returns ``<query_id_col>, rank, <id_col>, score``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
    schema = f"id {asked.schema['id'].dataType.simpleString()}, doc_id long, score long"
    parts = []
    for rows in _passes(asked):
        portion = Queries.of(rows)
        weights = corpus_weights(texts, portion.vocabulary)
        names = docs.sparkSession.createDataFrame(list(enumerate(portion.ids)), f"query long, {schema.split(',')[0]}")
        parts.append(best_per_task(texts, portion, weights, results).join(F.broadcast(names), "query").select("id", "doc_id", "score"))
    found = docs.sparkSession.createDataFrame([], schema)
    for part in parts:
        found = found.union(part)
    best_first = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= results)
    return ranked.select(F.col("id").alias(query_id_col), "rank", F.col("doc_id").alias(id_col), "score")
