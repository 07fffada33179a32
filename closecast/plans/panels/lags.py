"""Jobs for lag features, labels and scaling."""

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import scaling
from closecast.plans.market import Market
from closecast.settings import PORTFOLIO
from closecast.sources import tables
from closecast.sources.outputs import Outputs


def lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 75 unscaled lags per panel row: each measure lagged by one, two and three rows."""
    return Market(spark, input_dir).lagged.select(PORTFOLIO, "trade_date", "lags")


def direction_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each panel row by whether the target closed above its previous aligned close."""
    lagged = Market(spark, input_dir).lagged
    return lagged.select(
        PORTFOLIO, "trade_date", "close_price", "previous_close", "target"
    )


def fit_scaler(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each lag's mean and scale on the full panel, and return the stored table."""
    market = Market(spark, input_dir)
    scalers = scaling.with_lag_feature_name(
        scaling.fit_scalers(market.lagged), market.portfolios
    )
    return Outputs(spark, output_dir).replace(tables.FITTED_SCALERS, scalers)


def apply_saved_scaler(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise the lags of every portfolio that has a saved scaler, without refitting it."""
    market = Market(spark, input_dir)
    scaled = scaling.scale_lags(market.lagged, market.scalers, how="inner")
    return scaled.select(PORTFOLIO, "trade_date", "scaled_lags")
