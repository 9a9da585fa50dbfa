"""Components and running totals against plain Python."""

import random

from pyspark.sql import functions as F

from retailflow.operators.components import connected_components
from retailflow.operators.running import running_total


def _labels(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, a), label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 560)]
    edges += [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(40)]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame([*edges, *[(b, a) for a, b in edges[:9]], (7, 7), (None, 3)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _labels(edges) | {7: 7}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_running_total_over_slices_and_groups(spark):
    rows = [(i % 2, i, i % 5) for i in range(100)]
    df = spark.createDataFrame(rows, "g int, k long, n long").repartition(7)
    got = {r.k: r.t for r in running_total(df, "k", "n", "t", rows_per_slice=9).collect()}
    assert got == {k: sum(r[2] for r in rows if r[1] < k) for _, k, _ in rows}
    got = {r.k: r.t for r in running_total(df, "k", "n", "t", ["g"], 9).collect()}
    assert got == {k: sum(r[2] for r in rows if r[1] < k and r[0] == g) for g, k, _ in rows}
    assert running_total(df.filter(F.lit(False)), "k", "n", "t").count() == 0
