"""Consistency checks and drift monitoring for production artifacts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import monitoring
from closecast.operators.scaling import scale_lags
from closecast.plans.bars.ingest import split_at
from closecast.plans.market import Market
from closecast.settings import DEFAULT_CUTOFF


def validate_saved_artifacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List inconsistencies between each portfolio's symbols, scaler, manifest and model."""
    market = Market(spark, input_dir)
    return monitoring.validate_artifacts(
        market.portfolios, market.scalers, market.entries, market.saved_models
    )


def scaler_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each lag's drift from its saved mean and scale since the model was trained."""
    market = Market(spark, input_dir)
    recent_rows = monitoring.filter_since_training(market.lagged, market.saved_models)
    return monitoring.lag_drift(
        scale_lags(recent_rows, market.scalers), market.portfolios
    )


def feature_stability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model input's correlation with the label during and after the training period."""
    market = Market(spark, input_dir)
    return monitoring.input_stability(
        market.complete, market.lists, market.saved_models
    )


def forecast_revisions(
    spark: SparkSession, input_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Report how bars fetched at or after ``cutoff`` revised previously published probabilities."""
    market = Market(spark, input_dir)
    bars_before_cutoff, _ = split_at(market.daily_bars, cutoff)
    market_before_cutoff = Market(spark, input_dir, daily_bars=bars_before_cutoff)
    return monitoring.score_revisions(market_before_cutoff.scores, market.scores)
