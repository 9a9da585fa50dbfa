"""Streams write each key once, with the batch that held it first."""

import pytest

from retailflow.operators.relational import spread_by
from retailflow.streaming.common import BatchVersions, write_new_keys


@pytest.mark.parametrize("few", [False, True])
def test_keys_of_earlier_batches_are_left_out(spark, tmp_path, few):
    state = BatchVersions(spark, str(tmp_path / "state"))
    found = []
    for i, rows in enumerate(([(1, 7), (1, 7), (None, 8)], [(None, 8), (2, 7), (2, 7), (1, None)], [(1, None), (1, 7)])):
        batch = spark.createDataFrame(rows, "x long, y long")
        found.append({tuple(r) for r in write_new_keys(batch, i, state, ["x", "y"], [], ["x", "y"], few=few).collect()})
        state.complete(i)
    assert found == [{(1, 7), (None, 8)}, {(2, 7), (1, None)}, set()]
    assert not [p for p in tmp_path.iterdir() if p.name != "state"]


def test_partitions_grow_before_tasks_must_sort_what_they_read(spark):
    rows = spark.range(3_000)
    assert spread_by(rows, "id", 10).rdd.getNumPartitions() == 300
    assert spread_by(rows, "id", 10, most_rows_per_task=100).rdd.getNumPartitions() == 200
    assert spread_by(rows, "id", 10, most_rows_per_task=12).rdd.getNumPartitions() == 250
