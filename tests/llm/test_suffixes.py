import numpy as np
import pytest

from revlens.llm.suffixes import suffix_array


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_same_as_sorting_all_suffixes(letters):
    rng = np.random.default_rng(letters)
    for n in [*range(20), 100, 301]:
        text = rng.integers(1, letters + 1, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("depth", [1, 3, 4, 10, 50])
def test_equal_beginnings_stand_together(depth):
    rng = np.random.default_rng(depth)
    for n in (5, 50, 400):
        passage = rng.integers(1, 4, 90)
        text = np.concatenate([rng.integers(1, 3, n), passage, rng.integers(1, 3, n), passage, [1] * 100, passage])
        order = suffix_array(text, depth)
        assert sorted(order) == list(range(len(text)))
        beginnings = [text[i:i + depth].tolist() for i in order]
        assert beginnings == sorted(beginnings)
