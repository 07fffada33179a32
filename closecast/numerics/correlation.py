"""Pearson correlations over pairwise-complete observations (dates present in both series).

The sums for many correlations are computed with a few matrix products. If catastrophic cancellation
makes them unreliable, e.g. when a series is constant on a pair's shared dates, that pair is
recomputed directly.
"""

import numpy as np

# Maximum cancellation error allowed when computing a correlation from sums.
DEFAULT_TOLERANCE = 1e-11

# Batch size for directly computed pairs, which bounds memory usage.
DIRECT_BATCH = 2048


def pearson_paired(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the row-wise correlation of ``x`` and ``y``; NaN if either series is constant."""
    nan_mask = np.isnan(x) | np.isnan(y)
    counts = nan_mask.shape[1] - nan_mask.sum(axis=1)
    x, y = (
        _normalize_in_place(np.where(nan_mask, np.nan, series), nan_mask, counts)
        for series in (x, y)
    )
    return np.vecdot(x, y) / (np.sqrt(np.vecdot(x, x)) * np.sqrt(np.vecdot(y, y)))


def pearson_with_labels(series: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute :func:`pearson_paired` for 0/1 labels, deriving their variance from class counts."""
    nan_mask = np.isnan(series)
    counts = len(labels) - np.count_nonzero(nan_mask, axis=1)
    n_positive = labels.sum() - np.count_nonzero(nan_mask & (labels == 1), axis=1)
    x = _normalize_in_place(series.copy(), nan_mask, counts)
    ss_y = np.where(
        (0 < n_positive) & (n_positive < counts),
        n_positive * (1 - n_positive / counts),
        np.nan,
    )
    covariance = x @ labels - x.sum(axis=1) * n_positive / counts
    return covariance / np.sqrt(np.vecdot(x, x) * ss_y)


def _normalize_in_place(
    series: np.ndarray, nan_mask: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Mean-center each series and divide by its range, in place. Missing values become zero."""
    low, high = (
        ufunc.reduce(series, axis=1, initial=np.nan) for ufunc in (np.fmin, np.fmax)
    )
    series[nan_mask] = 0.0
    series -= (series.sum(axis=1) / counts)[:, None]
    series[nan_mask] = 0.0
    series /= np.where(high > low, high - low, np.nan)[:, None]
    return series


def pearson_from_sums(n, x, xx, y, yy, xy, tolerance: float = DEFAULT_TOLERANCE):
    """Compute correlations from counts and sums of values, squares and products.

    Also return a mask of the numerically unstable results.
    """
    ss_x, ss_y = xx - x * x / n, yy - y * y / n
    threshold = np.finfo(xx.dtype).eps / tolerance
    is_stable = (ss_x > threshold * xx) & (ss_y > threshold * yy)
    is_undefined = (n < 2) | (xx == 0) | (yy == 0)
    correlations = (xy - x * y / n) / (np.sqrt(ss_x) * np.sqrt(ss_y))
    return np.where(is_stable, correlations, np.nan), ~(is_stable | is_undefined)


def index_batches(mask: np.ndarray):
    """Yield the indices of the true entries in batches of at most ``DIRECT_BATCH``."""
    indices = np.nonzero(mask)
    for start in range(0, len(indices[0]), DIRECT_BATCH):
        yield tuple(axis[start : start + DIRECT_BATCH] for axis in indices)


def masked_powers(
    series: np.ndarray, dtype=np.float64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each value to the powers 0, 1 and 2, with zeros for non-finite values."""
    is_finite = np.isfinite(series)
    values = np.where(is_finite, series, 0.0).astype(dtype, copy=False)
    return is_finite.astype(dtype), values, values * values


def abs_correlation_rows(series: np.ndarray, start: int, n_rows: int) -> np.ndarray:
    """Return up to ``n_rows`` rows of the absolute correlation matrix, beginning at ``start``."""
    # Centering on the median keeps the sums small even if a ratio has an extreme outlier.
    median_idx = np.isfinite(series).sum(axis=1, keepdims=True) // 2
    mask, values, squares = masked_powers(
        series - np.take_along_axis(np.sort(series), median_idx, axis=1)
    )
    row_slice = slice(start, start + n_rows)
    # Only dates with missing values make a sum depend on the other series in the pair.
    is_complete = mask.all(axis=0)
    partial_mask = mask[:, ~is_complete]

    def sum_pairwise(terms: np.ndarray, other_rows: slice = slice(None)) -> np.ndarray:
        return (terms @ is_complete)[:, None] + terms[:, ~is_complete] @ partial_mask[
            other_rows
        ].T

    correlations, is_unstable = pearson_from_sums(
        n=sum_pairwise(mask[row_slice]),
        x=sum_pairwise(values[row_slice]),
        xx=sum_pairwise(squares[row_slice]),
        y=sum_pairwise(values, row_slice).T,
        yy=sum_pairwise(squares, row_slice).T,
        xy=values[row_slice] @ values.T,
    )
    for i, j in index_batches(is_unstable):
        correlations[i, j] = pearson_paired(series[start + i], series[j])
    diagonal = np.arange(len(correlations))
    correlations[diagonal, start + diagonal] = np.sign(
        correlations[diagonal, start + diagonal]
    )
    return np.minimum(np.abs(correlations), 1.0)
