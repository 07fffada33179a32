"""Compute a manifest's features from scaled rows and build the model table.

Features come in two formats. :func:`compute_features` builds one array per row, for storage in
tables. :func:`explode_features` streams one value at a time through generated code, which is
several times faster when the values are only aggregated. Neither shuffles the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.arrays import (
    with_pushdown_barrier,
    nullify_non_finite_entries,
    has_no_missing_values,
)
from closecast.functions.dates import month_start
from closecast.functions.formulas import (
    PLAIN_LAG,
    all_defined,
    divisor_lag_pairs,
    feature_value,
)
from closecast.functions.numeric import finite_or_null
from closecast.operators.lags import date_window
from closecast.operators.partitioning import sort_merge_join
from closecast.operators.scaling import has_all_inputs
from closecast.settings import LAG_DEPTH, MEASURE_COLUMNS, PORTFOLIO

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# KLL sketches of this size have a rank error below 0.0005 with 99% confidence.
SKETCH_SIZE = 6000

# Sketches are merged in two stages so that no single task merges those of every partition.
SKETCHES_PER_MERGE = 1000


def compute_features(scaled: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Add a ``features`` array in manifest order and a ``complete`` flag.

    A row is complete if none of its measures, scaled lags or manifest features are missing.
    Portfolios without a manifest are dropped.
    """
    values = F.transform(
        "recipes", lambda recipe: feature_value(F.col("scaled_lags"), recipe)
    )
    return (
        sort_merge_join(scaled, feature_lists)
        .select(*scaled.columns, with_pushdown_barrier(values).alias("features"))
        .withColumn("features", nullify_non_finite_entries(F.col("features")))
        .withColumn(
            "complete", has_all_inputs() & has_no_missing_values(F.col("features"))
        )
    )


def build_model_table(feature_rows: DataFrame) -> DataFrame:
    """Build the model table from the label and features of every complete row."""
    return feature_rows.filter("complete").select(
        PORTFOLIO, "trade_date", "target", "features"
    )


def with_prices(model_rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every price row with the label and features for its date, or nulls if unmatched.

    Each portfolio's prices are collected into one map, whose size is bounded by the number of
    dates. This makes portfolio the only join key and avoids shuffling a stored model table.
    """
    keys = [PORTFOLIO, "trade_date"]
    entries = F.collect_list(F.struct("trade_date", F.struct(*MEASURE_COLUMNS)))
    histories = prices.groupBy(PORTFOLIO).agg(
        F.map_from_entries(entries).alias("history")
    )
    matched = (
        model_rows.join(histories.hint("shuffle_hash"), PORTFOLIO)
        .withColumn("measures", F.col("history")[F.col("trade_date")])
        .select(*keys, "measures.*", "target", "features")
    )
    unmatched = prices.join(model_rows.select(keys), keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def add_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_no``, a zero-based row number per portfolio in date order."""
    row_no = (F.row_number().over(date_window()) - 1).cast("long").alias("row_no")
    return df.select(
        PORTFOLIO, "trade_date", row_no, *df.drop(PORTFOLIO, "trade_date").columns
    )


def explode_features(scaled: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Explode each scaled row into one row per recipe, with ``position``, ``recipe`` and ``value``.

    An empty ``recipes`` array produces a single row with a null position.
    """
    return (
        sort_merge_join(scaled, feature_lists)
        .select(
            *scaled.columns, F.posexplode_outer("recipes").alias("position", "recipe")
        )
        .withColumn("value", feature_value(F.col("scaled_lags"), F.col("recipe")))
        .withColumn("value", finite_or_null(F.col("value")))
    )


def null_feature_count() -> Column:
    """Return an aggregate expression that counts the nulls among a row's exploded features."""
    return F.count("position") - F.count("value")


def filter_complete_rows(scaled: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Keep the scaled rows that qualify for the model table, without computing their features."""
    recipes = F.col("recipes")
    with_divisors = feature_lists.select(
        PORTFOLIO, recipes, divisor_lag_pairs(recipes).alias("divisors")
    )
    return (
        sort_merge_join(scaled.filter(has_all_inputs()), with_divisors)
        .filter(all_defined(F.col("scaled_lags"), recipes, F.col("divisors")))
        .select(PORTFOLIO, "trade_date", "target", "scaled_lags")
    )


def get_dropped_rows(scaled: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Return the panel rows excluded from the model table, with the first applicable reason."""
    reasons = [
        "warm_up",
        "missing_measure",
        "missing_lag",
        "missing_scaler",
        "undefined_feature",
    ]
    reason_idx = (
        F.when(F.col("panel_row") < LAG_DEPTH, 0)
        .when(~F.col("measured"), 1)
        .when(~has_no_missing_values(F.col("lags")), 2)
        .when(~has_no_missing_values(F.col("scaled_lags")), 3)
    )
    reason = F.lit(reasons)[F.coalesce("gap", F.lit(4))]
    return (
        explode_features(scaled.withColumn("gap", reason_idx), feature_lists)
        .groupBy(PORTFOLIO, "trade_date", "gap")
        .agg(null_feature_count().cast("int").alias("null_features"))
        .filter(F.col("gap").isNotNull() | (F.col("null_features") > 0))
        .select(PORTFOLIO, "trade_date", reason.alias("reason"), "null_features")
    )


def monthly_quantiles(complete_rows: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of feature values by formula and month."""
    formula = F.col("formula")
    family = F.when(formula == PLAIN_LAG, "lag").otherwise(
        F.concat(F.lit("formula_"), formula)
    )
    sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        sketch, F.lit(list(QUANTILES.values()))
    )
    return (
        explode_features(
            complete_rows.select(PORTFOLIO, month_start(), "scaled_lags"), feature_lists
        )
        .filter(F.col("position").isNotNull())
        .withColumn("batch", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy(F.col("recipe.formula").alias("formula"), "month_start", "batch")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(family.alias("family"), "month_start")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            quantiles.alias("quantiles"),
        )
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )
