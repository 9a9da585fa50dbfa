"""Removal of repeated passages against a plain search of every string in every earlier document."""

import random

from retailflow.llm import repeated_text
from retailflow.llm.repeated_text import LENGTH, remove_repeats

DOCS = "doc_id long, text string, seed string, place string"


def plain_removal(docs):
    """``(id, bytes, removed runs, kept)`` of each document; a null id comes after all others."""
    order = [(float("inf") if i is None else i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, text in order:
        for p in range(len(text) - LENGTH + 1):
            first[text[p : p + LENGTH]] = min(i, first.get(text[p : p + LENGTH], i))
    out = []
    for (doc, _), (i, text) in zip(docs, order):
        gone = [False] * len(text)
        for p in range(len(text) - LENGTH + 1):
            if first[text[p : p + LENGTH]] < i:
                gone[p : p + LENGTH] = [True] * LENGTH
        edges = [p for p in range(len(text) + 1) if (p > 0 and gone[p - 1]) != (p < len(text) and gone[p])]
        out.append((str(doc), len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


def removal(spark, docs, partitions=3):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], DOCS).repartition(partitions)
    return sorted((str(r["doc_id"]), r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in remove_repeats(table).collect())


def random_documents(rng, n):
    """Made-up texts that share passages, whole copies and copies with a changed character."""
    words = ["alpha", "βeta", "the", "of", "gamma", "日本", "x", "  ", "\n", "\0"]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 40))) for _ in range(12)]
    docs = []
    for i in rng.sample(range(3 * n), n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(0, 6))]
        text = "".join(parts)
        if docs and rng.random() < 0.3:
            text = rng.choice(docs)[1]
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "!"]) + text[at:]
        docs.append((i, text))
    return docs


def test_equals_a_plain_search(spark, monkeypatch):
    docs = random_documents(random.Random(8), 150)
    docs += [(1000, None), (1001, ""), (1002, "a" * 49), (1003, "a" * 50), (1004, "a" * 3000), (1005, "ab" * 900), (1006, "b" + "ab" * 700), (1007, "a" * 51)]
    docs += [(None, docs[0][1]), (None, docs[0][1] + "?" * 60), (docs[3][0], docs[3][1]), (docs[4][0], docs[5][1] + "another text of the same id")]
    assert removal(spark, docs) == plain_removal(docs)


def test_long_texts_cut_into_slices_and_many_shards(spark, monkeypatch):
    rng = random.Random(9)
    long = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    docs = [(5, long), (7, "x" + long[300:9000] + "y" + long[100:15_000]), (2, long[7000:7100]), (9, long[::-1])]
    for name, value in [("SLICE_BYTES", 4096), ("SHARD_BYTES", 2000)]:
        monkeypatch.setattr(repeated_text, name, value)
    assert removal(spark, docs) == plain_removal(docs)


def test_empty_table_and_texts_without_repeats(spark):
    assert removal(spark, []) == []
    docs = [(1, "a text of its own that nobody else has written, ever, anywhere"), (2, None)]
    assert removal(spark, docs) == plain_removal(docs)


def test_seeds_cut_equal_strings_alike():
    """Wherever a string stands, its stretch has the same seed."""
    rng = random.Random(1)
    common = bytes(rng.randrange(65, 70) for _ in range(LENGTH))
    seeds = set()
    for _ in range(50):
        around = [bytes(rng.randrange(65, 70) for _ in range(rng.randrange(200))) for _ in range(2)]
        text, at = around[0] + common + around[1], len(around[0])
        for _, offset, size, seed, _ in repeated_text.stretches([text]):
            seeds |= {s for o, n, s in zip(offset.tolist(), size.tolist(), seed.tolist()) if o <= at <= o + n - LENGTH}
    assert len(seeds) == 1
