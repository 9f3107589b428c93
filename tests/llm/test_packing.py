"""The search for few sequences, against the fewest possible."""

import functools
import random
import time
import tracemalloc

import numpy as np
import pytest

from revlens.llm.packing import best_fit, local_search


def packed(lengths, size):
    lengths = np.array(lengths)
    found = local_search(best_fit(lengths, size), lengths, size)
    assert sorted(i for p in found for i in p) == list(range(len(lengths)))
    assert all(0 < lengths[p].sum() <= size for p in found)
    return len(found)


def fewest(lengths, size):
    """The least number of sequences, by trying everything."""
    @functools.cache
    def rest(left, room):
        if not left:
            return 0
        return min((rest(left[:i] + left[i + 1:], room - n) if n <= room else 1 + rest(left[:i] + left[i + 1:], size - n))
                   for i, n in enumerate(left) if i == 0 or left[i - 1] != n)
    return rest(tuple(sorted(lengths)), 0)


def test_small_cases_need_at_most_one_sequence_more_than_the_fewest():
    rng, missed = random.Random(3), 0
    for _ in range(150):
        lengths = [rng.randint(1, 10) for _ in range(rng.randint(1, 9))]
        gap = packed(lengths, 10) - fewest(lengths, 10)
        assert gap in (0, 1)
        missed += gap
    assert missed <= 3


@pytest.mark.parametrize("tokens", [1, 3, 5, 10, 513])
def test_many_equal_pieces_take_little_time_and_memory(tokens):
    tracemalloc.start()
    begin = time.monotonic()
    assert packed([tokens] * 8192, 1024) == -(-8192 // (1024 // tokens))
    assert time.monotonic() - begin < 60 and tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
