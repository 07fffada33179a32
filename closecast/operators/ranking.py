"""Feature ranking by absolute correlation with the label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.numeric import correlation_with_label
from closecast.operators.features import explode_features
from closecast.operators.partitioning import sort_merge_join
from closecast.settings import PORTFOLIO, TIE_TOLERANCE


def compute_label_correlations(
    scaled: DataFrame, feature_lists: DataFrame
) -> DataFrame:
    """Compute each manifest feature's signed label ``correlation`` over its ``n_rows`` values."""
    value = F.col("value")
    position = F.col("position")
    label = F.when(value.isNotNull(), F.col("target"))
    return (
        explode_features(scaled, feature_lists)
        .filter(position.isNotNull())
        .groupBy(PORTFOLIO, "position")
        .agg(
            F.count(value).alias("n_rows"),
            correlation_with_label(value, label).alias("correlation"),
        )
        .transform(sort_merge_join, feature_lists)
        .select(
            PORTFOLIO,
            F.col("ordinals")[position].alias("ordinal"),
            F.col("feature_names")[position].alias("feature"),
            "n_rows",
            "correlation",
        )
    )


def rank_features(scaled: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Assign each manifest feature a 1-based ``feature_rank`` by descending ``abs_corr``.

    Ties go to the lower ordinal, and features with a null correlation rank last.
    """
    portfolio_window = Window.partitionBy(PORTFOLIO)
    corr_window = portfolio_window.orderBy(F.desc_nulls_last("abs_corr"), "ordinal")
    is_tied = F.lag("abs_corr").over(corr_window) - F.col("abs_corr") <= TIE_TOLERANCE
    return (
        compute_label_correlations(scaled, feature_lists)
        .withColumn("abs_corr", F.abs("correlation"))
        .withColumn("opens_tier", F.when(is_tied, 0).otherwise(1))
        .withColumn("tier", F.sum("opens_tier").over(corr_window))
        .withColumn(
            "feature_rank",
            F.row_number().over(portfolio_window.orderBy("tier", "ordinal")),
        )
        .select(PORTFOLIO, "feature_rank", "ordinal", "feature", "abs_corr")
    )
