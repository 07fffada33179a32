"""Tests for correlations of series with missing values."""

import tracemalloc

import numpy as np
import pandas as pd

from closecast.numerics.correlation import abs_correlation_rows, pearson_paired


def make_series_with_gaps() -> np.ndarray:
    rng = np.random.default_rng(0)
    series = rng.standard_cauchy((60, 2000))
    series[:, :40][rng.random((60, 40)) < 0.3] = np.nan
    return series


def test_correlation_block_uses_pairwise_complete_observations():
    series = make_series_with_gaps()
    expected = pd.DataFrame(series.T).corr().abs().to_numpy()
    np.testing.assert_allclose(
        abs_correlation_rows(series, 20, 25), expected[20:45], atol=1e-11
    )


def test_label_correlation_peak_memory_is_below_three_times_input_size():
    series = make_series_with_gaps()
    labels = np.arange(2000) % 3 // 2 * 1.0
    tracemalloc.start()
    actual = pearson_paired(series, labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = pd.DataFrame(series.T).corrwith(pd.Series(labels))
    np.testing.assert_allclose(actual, expected, atol=1e-13)
    assert peak_bytes < 3 * series.nbytes
