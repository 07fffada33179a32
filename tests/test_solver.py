"""Tests for the executor-side solver on ill-conditioned problems."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from closecast.operators.bars import trade_date
from closecast.plans.training import fits
from closecast.sources.inputs import Inputs
from tests import made_up


def make_ill_conditioned_problem(
    n_rows: int, n_features: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a dataset with heavy-tailed, constant, collinear and near-separating features."""
    rng = np.random.default_rng(seed)
    x = rng.standard_cauchy((n_rows, n_features))
    y = (np.arange(n_rows) % 3 == 0).astype(float)
    x[:, 1], x[:, 2], x[:, 3], x[:, 4] = 0.0, x[:, 0], 1 - x[:, 0], x[:, 6] + x[:, 7]
    x[:, 5] = 4 * y + rng.normal(size=n_rows)
    x[0, 8] = 1e7
    return x, y


@pytest.mark.parametrize("outlier", [1e9, 1e12, 1e15])
def test_extreme_price_outlier_does_not_drop_fits(
    spark, sample_market, tmp_path, outlier
):
    inputs = Inputs(spark, sample_market.folder)
    target_symbols = [row["target_symbol"] for row in sample_market.rows("portfolios")]
    is_outlier_bar = F.col("symbol").isin(target_symbols) & (
        trade_date() == date(2022, 6, 15)
    )
    high = F.when(is_outlier_bar, outlier).otherwise(F.col("high_price"))
    inputs.daily_bars.withColumn("high_price", high).write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )
    for table_name in ("portfolios", "saved_scalers", "saved_manifests"):
        made_up.copy_table(sample_market.folder, str(tmp_path), table_name)
    n_fitted = fits.fit_logistic_l2(spark, sample_market.folder).count() // 2
    assert fits.fit_logistic_l1_path(spark, str(tmp_path)).count() == 10 * n_fitted
    if outlier == 1e15:
        assert fits.tune_penalty_settings(spark, str(tmp_path)).count() == 20 * n_fitted
        n_folds = fits.walk_forward_validation(spark, sample_market.folder).count()
        assert fits.walk_forward_validation(spark, str(tmp_path)).count() == n_folds
