"""The array idioms that tasks rely on."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillsift.llm import arrays


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 40) | st.integers(0, (1 << 64) - 1)))
def test_hashes_sort_stably_even_if_only_their_low_bits_differ(values):
    order, in_order = arrays.sort_hashes(np.array(values, np.uint64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert in_order.tolist() == sorted(values)


def test_equal_values_are_grouped_in_their_own_order():
    order, starts, counts = arrays.group_by_value(np.array([7, -1, 7, 0, -1, 7]))
    groups = [
        order[start : start + count].tolist() for start, count in zip(starts, counts)
    ]
    assert sorted(groups) == [[0, 2, 5], [1, 4], [3]]


@pytest.mark.parametrize("n_columns", [0, 1, 100])
def test_packing_a_part_of_a_matrix_loses_nothing(n_columns):
    matrix = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, (3, 200))[
        :, :n_columns
    ]
    assert np.array_equal(
        arrays.decompress_array(arrays.compress_array(matrix), np.int64, 3), matrix
    )
