"""Tests for correlation matrices and correlation-based feature selection against pandas."""

import csv
import gzip
from functools import cache

import numpy as np
import pandas as pd
import pytest

from closecast.numerics.correlation import abs_correlation_rows


@cache
def correlation_matrices(market) -> dict[int, pd.DataFrame]:
    """Return each portfolio's absolute correlation matrix, indexed by feature ordinal."""
    manifest_values = market.table("manifest_values").to_pandas()
    return {
        portfolio_id: group.pivot(index="trade_date", columns="ordinal", values="value")
        .corr()
        .abs()
        for portfolio_id, group in manifest_values.groupby("portfolio_id")
    }


def manifest_names(market) -> dict[tuple[int, int], str]:
    return {
        (r["portfolio_id"], r["ordinal"]): r["feature"]
        for r in market.rows("saved_manifests")
    }


def test_correlation_is_accurate_when_outlier_or_all_variance_is_outside_shared_dates():
    series = np.random.default_rng(1).normal(size=(6, 40))
    series[0, 0] = 1e15
    series[1, :25] = np.nan
    series[2, 25:] = 0.1
    series[3, 25:] += 1e7
    series[4] = np.nan
    series[5, 1:] = np.nan
    with np.errstate(all="ignore"):
        actual = np.vstack(
            [abs_correlation_rows(series, start_row, 4) for start_row in (0, 4)]
        )
    np.testing.assert_allclose(
        actual, pd.DataFrame(series.T).corr().abs(), rtol=0, atol=1e-8
    )
    assert np.isnan(actual[1, 2])
