"""Distinct values by sorting against numpy's own."""

import numpy as np
import pytest

from citysafe.llm.textblocks import distinct, numbered


@pytest.mark.parametrize("values", [[], [7], [3, 3, 3], [5, 0, 5, 2, 0], [2**62, 1, 2**62, 2**62 - 1]])
def test_distinct_values_and_their_places(values):
    values = np.array(values, np.int64)
    found, place = numbered(values)
    assert distinct(values).tolist() == found.tolist() == sorted(set(values.tolist()))
    assert found[place].tolist() == values.tolist()


def test_many_values():
    values = np.random.default_rng(1).integers(0, 1 << 32, 100_000) // 4096 * 4096
    for mine, numpys in zip(numbered(values), np.unique(values, return_inverse=True)):
        assert np.array_equal(mine, numpys)
