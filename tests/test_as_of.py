"""The as-of join against a nested loop over all versions."""

import random

from retailflow.operators.as_of import as_of_join


def plain_as_of(rows, versions):
    out = []
    for key, time, note in rows:
        valid = [v for v in versions if None not in (key, time) and v[0] == key and v[1] is not None and v[1] <= time]
        best = max(valid, key=lambda v: (v[1], v[2] is not None, v[2] or "", v[3] or 0), default=None)
        out.append((key, time, note, *((best[2], best[3], best[1]) if best else (None, None, None))))
    return sorted(out, key=str)


def test_equals_a_nested_loop_whatever_the_chunks(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice([None, *range(30)]), "line") for _ in range(300)]
    versions = [(rng.choice([1, 2, 4, None]), rng.choice([None, *range(3, 25)]), rng.choice(["a", "b", None]), rng.randrange(3)) for _ in range(90)]
    df = spark.createDataFrame(rows, "id long, at long, name_in_use string")
    history = spark.createDataFrame(versions, "id long, since long, name string, size long")
    for chunk in (1, 7, 1000):
        found = as_of_join(df, history, "id", "at", "since", ["name", "size"], chunk)
        assert found.columns == ["id", "at", "name_in_use", "name", "size", "since"]
        assert sorted(map(tuple, found.collect()), key=str) == plain_as_of(rows, versions)


def test_no_versions_and_no_rows(spark):
    df = spark.createDataFrame([(1, 5)], "id long, at long")
    history = spark.createDataFrame([], "id long, since long, name string")
    assert [tuple(r) for r in as_of_join(df, history, "id", "at", "since", ["name"]).collect()] == [(1, 5, None, None)]
    assert as_of_join(df.limit(0), history, "id", "at", "since", ["name"]).count() == 0
