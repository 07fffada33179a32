"""Validation and drift checks for saved scalers, manifests and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.names import lag_names
from closecast.functions.numeric import correlation_with_label, mean_and_stddev
from closecast.operators.features import add_row_numbers
from closecast.operators.partitioning import sort_merge_join
from closecast.operators.scaling import with_lag_feature_name
from closecast.operators.scoring import (
    build_input_cells,
    is_valid_model,
    with_input_names,
)
from closecast.settings import LABEL_NAME, PORTFOLIO

# Probability changes within this tolerance do not count as revisions.
REVISION_TOLERANCE = 1e-9


def validate_artifacts(
    portfolios: DataFrame, scalers: DataFrame, entries: DataFrame, models: DataFrame
) -> DataFrame:
    """Return one row per portfolio, problem and feature (empty for artifact-level problems).

    ``scalers`` must include lag numbers, and ``entries`` holds the resolved manifests.
    """
    feature = F.col("feature")
    scaler_summary = scalers.groupBy(PORTFOLIO).agg(
        F.collect_list(F.when(F.col("lag_no").isNotNull(), feature)).alias(
            "scaled_names"
        )
    )
    manifest_summary = entries.groupBy(PORTFOLIO).agg(
        F.min_by(feature, "ordinal").alias("first_name"),
        F.collect_set(F.when(F.col("kind") != "label", feature)).alias("listed_names"),
        F.collect_set(F.when(F.col("kind") == "unknown", feature)).alias(
            "unknown_names"
        ),
    )
    model_summary = models.select(
        PORTFOLIO,
        is_valid_model().alias("intact"),
        F.array_compact("features").alias("input_names"),
    )

    def flag_artifact(condition: Column) -> Column:
        return F.when(condition, F.lit([""]))

    # A missing artifact has null arrays, so it produces no feature-level problems.
    features_by_problem = {
        "no_scaler": flag_artifact(F.col("scaled_names").isNull()),
        "no_manifest": flag_artifact(F.col("first_name").isNull()),
        "no_model": flag_artifact(F.col("intact").isNull()),
        "label_not_first": flag_artifact(F.col("first_name") != LABEL_NAME),
        "broken_model": flag_artifact(~F.col("intact")),
        "missing_scaler": F.array_except(lag_names(), "scaled_names"),
        "unknown_feature": F.col("unknown_names"),
        "not_in_manifest": F.array_except("input_names", "listed_names"),
    }
    problems = F.map_from_arrays(
        F.lit(list(features_by_problem)), F.array(*features_by_problem.values())
    )
    return (
        sort_merge_join(portfolios, scaler_summary, how="left")
        .transform(sort_merge_join, manifest_summary, how="left")
        .transform(sort_merge_join, model_summary, how="left")
        .select(PORTFOLIO, F.explode(problems).alias("problem", "features"))
        .select(PORTFOLIO, "problem", F.explode("features").alias("feature"))
    )


def lag_drift(scaled: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and maximum magnitude of each scaled lag with values.

    Without drift, the mean is near 0 and the standard deviation near 1.
    """
    value = F.col("value")
    mean, stddev = mean_and_stddev(value)
    drift = (
        scaled.select(
            PORTFOLIO, F.posexplode_outer("scaled_lags").alias("lag_no", "value")
        )
        .filter(value.isNotNull())
        .groupBy(PORTFOLIO, "lag_no")
        .agg(
            F.count("*").alias("n_rows"),
            mean.alias("scaled_mean"),
            stddev.alias("scaled_std"),
            F.max(F.abs(value)).alias("max_abs"),
        )
    )
    return with_lag_feature_name(drift, portfolios)


def filter_since_training(df: DataFrame, models: DataFrame) -> DataFrame:
    """Keep the rows dated on or after the training date of their portfolio's model."""
    joined = df.join(models.select(PORTFOLIO, "trained_on"), PORTFOLIO)
    return joined.filter(F.col("trade_date") >= F.col("trained_on")).drop("trained_on")


def input_stability(
    complete_rows: DataFrame, feature_lists: DataFrame, models: DataFrame
) -> DataFrame:
    """Compare each model input's signed label correlation between training rows and later rows."""
    split_rows = (
        add_row_numbers(complete_rows)
        .join(models.select(PORTFOLIO, "train_rows"), PORTFOLIO)
        .withColumn("training", F.col("row_no") < F.col("train_rows"))
    )
    is_training = F.col("training")
    correlation = F.col("correlation")
    input_correlations = (
        build_input_cells(split_rows, feature_lists, models)
        .groupBy(PORTFOLIO, "position", is_training)
        .agg(
            correlation_with_label(F.col("value"), F.col("target")).alias("correlation")
        )
        .groupBy(PORTFOLIO, "position")
        .agg(
            F.max(F.when(is_training, correlation)).alias("train_corr"),
            F.max(F.when(~is_training, correlation)).alias("later_corr"),
        )
    )
    sign_flipped = (F.sign("train_corr") * F.sign("later_corr") < 0).alias(
        "sign_flipped"
    )
    return with_input_names(input_correlations, models).select(
        PORTFOLIO, "input_no", "feature", "train_corr", "later_corr", sign_flipped
    )


def score_revisions(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Compare two scoring runs of the same models by date, for portfolios that had old scores."""

    def select_forecast(scores: DataFrame, alias: str) -> DataFrame:
        forecast = F.struct("probability", "predicted").alias(alias)
        return scores.select(PORTFOLIO, "trade_date", forecast)

    before, after = F.col("before"), F.col("after")
    abs_change = F.abs(before.probability - after.probability)
    revision = F.when(abs_change > REVISION_TOLERANCE, abs_change)
    return (
        select_forecast(old_scores, "before")
        .join(select_forecast(new_scores, "after"), [PORTFOLIO, "trade_date"], "full")
        .groupBy(PORTFOLIO)
        .agg(
            F.count(before).alias("old_rows"),
            F.count_if(after.isNull()).alias("withdrawn_rows"),
            F.count_if(before.isNull()).alias("added_rows"),
            F.count(revision).alias("revised_rows"),
            F.count_if(before.predicted != after.predicted).alias("flipped_rows"),
            F.coalesce(F.max(revision), F.lit(0.0)).alias("max_change"),
        )
        .filter(F.col("old_rows") > 0)
    )
