"""Suffix order and common prefixes against sorting the suffixes themselves."""

import numpy as np
import pytest

from retailflow.llm.induced_sorting import suffix_order


def plain(text, limit):
    suffixes = sorted(((text[i:].tolist(), i) for i in range(len(text) - 1)), reverse=True)
    common = [0]
    for (a, _), (b, _) in zip(suffixes, suffixes[1:]):
        common.append(next((i for i, (x, y) in enumerate(zip(a, b)) if x != y or i == limit), limit))
    return [i for _, i in suffixes], common


def texts():
    rng = np.random.default_rng(2)
    for symbols, size in [(2, 1), (2, 2), (2, 60), (3, 400), (5, 900), (250, 900)]:
        yield rng.integers(1, symbols, size, endpoint=True)
    yield np.ones(200)
    yield np.arange(200, 1, -1)
    yield np.arange(1, 200)
    yield np.tile([3, 1, 2, 2], 80)
    yield np.concatenate([np.tile(rng.integers(1, 9, 70), 2) for _ in range(5)])


@pytest.mark.parametrize("memory", [1 << 20, 50])
def test_equals_sorted_suffixes_in_memory_and_on_disk(memory):
    for body in texts():
        text = np.append(body, 0).astype(np.uint16)
        order, common = suffix_order(text, 20, memory)
        assert (order.tolist(), common.tolist()) == plain(text, 20)


def test_many_symbols():
    rng = np.random.default_rng(4)
    for memory in (1 << 20, 100):
        text = np.append(rng.integers(1, 5000, 3000), 0).astype(np.uint32)
        assert suffix_order(text, 0, memory)[0].tolist() == plain(text, 1)[0]
