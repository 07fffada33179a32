"""Tests for the feature search, using brute-force candidate generation as the reference."""

import numpy as np
import pytest
from closecast.operators.seeds import draw_triple


@pytest.mark.parametrize(
    ("seed", "lags"),
    [(0, [63, 56, 31]), (1, [10, 63, 57]), (42, [47, 1, 20]), (49999, [64, 38, 44])],
)
def test_draw_triple_returns_expected_lags(seed, lags):
    assert draw_triple(seed) == lags
