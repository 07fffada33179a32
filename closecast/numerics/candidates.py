"""Correlate every candidate feature with the label without materializing the candidates.

With one lag fixed as the pivot, each formula is a product of two series: a spread from the pivot
times either a lag or the reciprocal of another spread. The sums needed for a correlation can then
be computed as matrix products, for all triples with that pivot at once.
"""

import numpy as np

from closecast.functions.formulas import (
    FORMULAS,
    POSITION,
    SPREAD_RATIO,
    WEIGHTED_SPREAD,
)
from closecast.numerics.correlation import (
    DEFAULT_TOLERANCE,
    index_batches,
    pearson_from_sums,
    pearson_paired,
    masked_powers,
)

CANDIDATE_FORMULAS = np.array([POSITION, WEIGHTED_SPREAD, SPREAD_RATIO])


def evaluate_recipes(
    lags: np.ndarray, formulas: np.ndarray, triples: np.ndarray
) -> np.ndarray:
    """Compute the series for each recipe. Undefined values and unknown formulas yield NaN."""
    series = np.full((len(formulas), lags.shape[1]), np.nan)
    for formula_id, formula in FORMULAS.items():
        mask = formulas == formula_id
        series[mask] = formula(*lags[triples[mask].T], np.divide)
    series[np.isinf(series)] = np.nan
    return series


def candidate_correlations(
    lags: np.ndarray,
    labels: np.ndarray,
    triples: np.ndarray,
    dtype=np.float64,
    tolerance: float = DEFAULT_TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observation count and label correlation per triple (row) and formula (column)."""
    is_positive = labels == 1
    lags = np.hstack([lags[:, is_positive], lags[:, ~is_positive]])
    n_positive = is_positive.sum()
    labels = (np.arange(len(labels)) < n_positive).astype(float)
    a, b, c = triples.T
    lag_powers = masked_powers(lags, dtype)
    sums = np.empty((5, len(triples), len(CANDIDATE_FORMULAS)), dtype)
    for pivot, pivot_series in enumerate(lags):
        spread = lags - pivot_series
        spread_powers = masked_powers(spread, dtype)
        ratio_sums = _product_sums(
            spread_powers, masked_powers(1 / spread, dtype), n_positive
        )
        product_sums = _product_sums(spread_powers, lag_powers, n_positive)
        b_pivot_idx = np.flatnonzero(b == pivot)
        c_pivot_idx = np.flatnonzero(c == pivot)
        sums[:, b_pivot_idx, 0] = ratio_sums[:, c[b_pivot_idx], a[b_pivot_idx]]
        sums[:, b_pivot_idx, 1] = product_sums[:, a[b_pivot_idx], c[b_pivot_idx]]
        sums[:, c_pivot_idx, 2] = ratio_sums[:, a[c_pivot_idx], b[c_pivot_idx]]

    n, x, xx, y, xy = sums
    correlations, is_unstable = pearson_from_sums(n, x, xx, y, y, xy, tolerance)
    for seeds, formula_idx in index_batches(is_unstable & (y < n)):
        series = evaluate_recipes(lags, CANDIDATE_FORMULAS[formula_idx], triples[seeds])
        correlations[seeds, formula_idx] = pearson_paired(series, labels)
    return n, correlations


def _product_sums(left, right, n_positive: int) -> np.ndarray:
    """Return n, sum(x), sum(x^2), sum(y) and sum(xy) for each product x of a left and right series.

    The label y must be 1 for the first ``n_positive`` dates and 0 for the rest.
    """
    y, xy = (left[k][:, :n_positive] @ right[k][:, :n_positive].T for k in (0, 1))
    neg_counts, neg_sums = (
        left[k][:, n_positive:] @ right[k][:, n_positive:].T for k in (0, 1)
    )
    return np.stack([y + neg_counts, xy + neg_sums, left[2] @ right[2].T, y, xy])
