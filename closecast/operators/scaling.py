"""Lag standardisation, using a mean and a scale per portfolio and lag.

Scalers are saved by lag name and applied by lag number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.arrays import (
    codegen_array,
    with_pushdown_barrier,
    nullify_non_finite_entries,
    has_no_missing_values,
)
from closecast.functions.names import lag_number
from closecast.functions.numeric import mean_and_stddev
from closecast.operators.partitioning import sort_merge_join
from closecast.operators.portfolios import with_lag_names
from closecast.settings import LAG_COUNT, PORTFOLIO


def fit_scalers(lagged: DataFrame, key: str = PORTFOLIO) -> DataFrame:
    """Compute the mean and population standard deviation of each ``lag_no``, ignoring its nulls.

    A constant lag gets a scale of 1; an all-null lag gets a null mean and scale.
    """
    mean, stddev = mean_and_stddev(F.col("value"))
    return (
        lagged.select(key, F.posexplode_outer("lags").alias("lag_no", "value"))
        .groupBy(key, "lag_no")
        .agg(
            F.count("value").alias("n_rows"),
            mean.alias("mean_value"),
            F.when(stddev == 0, 1.0).otherwise(stddev).alias("scale_value"),
        )
    )


def with_lag_feature_name(
    lag_stats: DataFrame, portfolios: DataFrame, key: str = PORTFOLIO
) -> DataFrame:
    """Add a ``feature`` column with the name of each ``lag_no``."""
    stat_columns = lag_stats.drop(key, "lag_no").columns
    feature_name = F.col("lag_names")[F.col("lag_no")].alias("feature")
    return with_lag_names(lag_stats, portfolios, key).select(
        key, "lag_no", feature_name, *stat_columns
    )


def with_lag_number(scalers: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Add the ``lag_no`` of each saved ``feature``, or null if the portfolio has no such lag."""
    lag_no = lag_number(F.col("lag_names"), F.col("feature")).alias("lag_no")
    return with_lag_names(scalers, portfolios).select(*scalers.columns, lag_no)


def scale_lags(
    lagged: DataFrame, scalers: DataFrame, key: str = PORTFOLIO, how: str = "left"
) -> DataFrame:
    """Add ``scaled_lags``, with nulls for missing lags, missing scalers and non-finite results.

    With ``how="inner"``, portfolios with no scaler rows are dropped.
    """
    scaled_exprs = (
        f"try_divide(lags[{n}] - means[{n}], scales[{n}])" for n in range(LAG_COUNT)
    )
    return (
        sort_merge_join(lagged, _collect_scaler_arrays(scalers, key), key, how)
        .select(*lagged.columns, codegen_array(scaled_exprs).alias("scaled_lags"))
        .withColumn("scaled_lags", nullify_non_finite_entries(F.col("scaled_lags")))
        .withColumn("scaled_lags", with_pushdown_barrier(F.col("scaled_lags")))
    )


def _collect_scaler_arrays(scalers: DataFrame, key: str) -> DataFrame:
    """Collect up to 75 scalers per key into ``means`` and ``scales`` indexed by lag number."""
    entry = F.struct("lag_no", F.struct("mean_value", "scale_value"))
    entries = F.collect_list(F.when(F.col("lag_no").isNotNull(), entry))
    lag_numbers = F.sequence(F.lit(0), F.lit(LAG_COUNT - 1))
    return (
        scalers.groupBy(key)
        .agg(F.map_from_entries(entries).alias("by_number"))
        .select(
            key,
            F.transform(lag_numbers, lambda n: F.col("by_number")[n]).alias("state"),
        )
        .selectExpr(key, "state.mean_value AS means", "state.scale_value AS scales")
    )


def has_all_inputs() -> Column:
    """Check whether a scaled row has its own 25 measures and all 75 scaled lags."""
    return F.col("measured") & has_no_missing_values(F.col("scaled_lags"))
