"""The trie of conversation beginnings against a plain one built in memory."""

import hashlib
import random

import pytest

from retailflow.llm.prefix_trie import prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, depth string, owner string"


def plain_nodes(conversations):
    """Nodes of ``{id: [(role, text), ...]}``, counted by looking at every prefix of every conversation."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        out.append((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def nodes_of(spark, conversations, **options):
    rows = [(c, i, role or None, text or None, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_nodes(spark.createDataFrame(rows, TURNS), ids, **options).collect()), key=str)


def random_conversations(rng, n):
    """Made-up chats over few different turns, so that many begin alike and some are equal."""
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", ""), ("", "日本"), ("assistant", "yes"), ("user", "")]
    return {c: [rng.choice(turns[: rng.randint(1, 6)]) for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))] for c in rng.sample(range(10 * n), n)}


@pytest.mark.parametrize("cells", [1 << 16, 4])
def test_equals_a_plain_trie_however_small_the_sketch(spark, cells):
    conversations = random_conversations(random.Random(3), 150)
    conversations |= {5000 + c: [("user", "the same"), ("assistant", "answer")] for c in range(200)}
    assert nodes_of(spark, conversations, cells=cells) == plain_nodes(conversations)


def test_a_chain_in_which_each_conversation_goes_one_turn_further(spark):
    conversations = {c: [("user", str(i)) for i in range(c)] for c in range(12)}
    assert nodes_of(spark, conversations) == plain_nodes(conversations)


def test_missing_values_and_empty_tables(spark):
    assert prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(None, 1, "user", "a", "", ""), (1, None, None, None, "", ""), (1, 0, "user", "b", "", ""), (2, 3, "", "", "", ""), (2, 4, "user", "b", "", "")]
    found = prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in found) == [(0, 2), (1, 2), (2, 2)]
