"""Ranked search against a plain scorer that looks at every document and term."""

import math
import random
import re

from retailflow.llm import lexical_search
from retailflow.llm.lexical_search import rank_documents

DOCS = "doc_id long, text string, id string, score string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    terms = [(i, plain_terms(t)) for i, t in docs]
    n_docs, length = sum(1 for _, t in terms if t), sum(len(t) for _, t in terms)
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in plain_terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in terms) + 1))) for t in wanted}
        scored = []
        for doc, words in terms:
            m = 50 + (50 * len(words) * n_docs) // max(length, 1)
            score = sum(w * (10**9 * words.count(t) // (1000 * words.count(t) + 20 * m)) for t, w in weight.items() if t in words)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, r, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(scored, key=lambda x: x[:3])[:k], 1)]
    return sorted(out)


def ranked(spark, docs, items, k, partitions=3):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], DOCS).repartition(partitions)
    return sorted(map(tuple, rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k).collect()))


def random_texts(rng, n, words):
    """Texts over few words, some of them in nearly every text and others rare."""
    return [" ".join(rng.choice(words[: rng.randint(1, len(words))]) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_ranks_as_a_plain_scorer(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "élan", "ÉLAN", "x1", "it's", "über-all", "日本", "rare", "_under_", "42", "q", "zz", "last"]
    docs = list(enumerate(random_texts(rng, 400, words)))
    docs += [(500, None), (501, ""), (502, "..."), (None, "rare the"), (7, "rare the"), (503, "rare " * 30_000), (504, docs[3][1]), (505, docs[3][1])]
    items = list(enumerate(random_texts(rng, 12, words))) + [(50, None), (51, "absent"), (52, "rare"), (52, "last"), (53, "the")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")  # several blocks for each task
    try:
        for k in (1, 7, 50):
            assert ranked(spark, docs, items, k) == plain_ranking(docs, items, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_queries_in_portions_and_empty_tables(spark, monkeypatch):
    docs, items = [(1, "a b"), (2, "b c"), (3, "c")], [(1, "a"), (1, "b"), (2, "c"), (3, "b")]
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 1)
    assert ranked(spark, docs, items, 5) == plain_ranking(docs, items, 5)
    assert ranked(spark, [], items, 5) == []
    assert ranked(spark, docs, [], 5) == []


def test_a_high_score_to_beat_skips_documents():
    """With the score of the best document to beat, only documents that reach it are returned."""
    import pyarrow as pa

    texts = ["a b c", "a", "b", "a b", "c c c a"] * 20
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": texts})
    queries = lexical_search.Queries.of([{"id": 1, "text": "a b c"}])
    weights = lexical_search.Weights(100, 220, lexical_search.np.array([300, 900, 1500]))
    block = lexical_search.Block(batch, queries.vocabulary, weights)
    found, scores = block.search(queries.terms[0], 1)
    assert len(found) == 100
    again, best = block.search(queries.terms[0], int(scores.max()))
    assert again.tolist() == [i for i, s in zip(found, scores) if s == scores.max()] and set(best) == {scores.max()}
