"""Scoring with saved models. Model inputs are matched to the manifest by name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.arrays import with_pushdown_barrier
from closecast.functions.formulas import PLAIN_LAG, feature_value
from closecast.functions.logistic import forecast_columns
from closecast.operators.features import explode_features, null_feature_count
from closecast.operators.partitioning import sort_merge_join
from closecast.operators.scaling import has_all_inputs
from closecast.settings import PORTFOLIO


def is_valid_model() -> Column:
    """Check that a model's features and coefficients have equal length and contain no nulls."""
    # The shorter array is padded with nulls.
    pair_is_valid = F.zip_with(
        "features", "coefficients", lambda f, c: f.isNotNull() & c.isNotNull()
    )
    return ~F.array_contains(pair_is_valid, False)


def get_usable_models(models: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Return the valid models whose inputs are all in the manifest, joined to their feature lists.

    ``positions`` holds each input's index in the feature list.
    """
    positions = F.transform(
        "features", lambda name: F.array_position("feature_names", name) - 1
    )
    return (
        sort_merge_join(models.filter(is_valid_model()), feature_lists, how="left")
        .withColumn("positions", with_pushdown_barrier(positions.cast("array<int>")))
        .filter(F.forall("positions", lambda position: position >= 0))
    )


def score(scaled: DataFrame, feature_lists: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the ``margin``, ``probability`` and ``predicted`` class of every complete row.

    Rows include their model's ``trained_on``, ``train_rows`` and ``total_rows``. No feature array
    is materialised: each value is computed, weighted and summed in one code-generated loop.
    """
    # Features that the model does not use still count towards row completeness.
    unused_recipes = F.filter(
        "recipes",
        lambda recipe, position: ~recipe.formula.eqNullSafe(PLAIN_LAG)
        & ~F.array_contains("positions", position),
    )
    zero_weight_recipes = F.transform(
        unused_recipes, lambda recipe: recipe.withField("coefficient", F.lit(0.0))
    )
    terms = get_usable_models(models, feature_lists).select(
        PORTFOLIO, F.concat(_weighted_recipes(), zero_weight_recipes).alias("recipes")
    )
    totals = (
        explode_features(scaled.filter(has_all_inputs()), terms)
        .groupBy(PORTFOLIO, "trade_date", "target")
        .agg(_weighted_total())
    )
    return _with_forecast(totals.filter(F.col("total").isNotNull()), models)


def score_stored_features(
    model_table: DataFrame, usable_models: DataFrame
) -> DataFrame:
    """Score like :func:`score`, using stored feature arrays and :func:`get_usable_models`."""
    terms = usable_models.select(PORTFOLIO, "positions", "coefficients").hint(
        "shuffle_hash"
    )
    term = F.col("coefficients")[F.col("place")] * F.col("features")[F.col("position")]
    totals = (
        model_table.join(terms, PORTFOLIO)
        .select("*", F.posexplode_outer("positions").alias("place", "position"))
        .groupBy(PORTFOLIO, "trade_date", "target")
        .agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("total"))
    )
    return _with_forecast(totals, usable_models)


def score_unchecked(
    scaled: DataFrame, feature_lists: DataFrame, models: DataFrame
) -> DataFrame:
    """Score rows without checking completeness. Scores are null if any model input is null."""
    cells = build_input_cells(scaled, feature_lists, models)
    return _with_forecast(
        cells.groupBy(PORTFOLIO, "trade_date").agg(_weighted_total()), models
    )


def build_input_cells(
    scaled: DataFrame, feature_lists: DataFrame, models: DataFrame
) -> DataFrame:
    """Explode to one row per date and usable model input, with its recipe and ``coefficient``."""
    terms = get_usable_models(models, feature_lists).select(
        PORTFOLIO, _weighted_recipes().alias("recipes")
    )
    return explode_features(scaled, terms)


def build_input_vectors(
    complete_rows: DataFrame, feature_lists: DataFrame, models: DataFrame
) -> DataFrame:
    """Return each complete row's label and ``inputs`` array, in the model's feature order."""
    terms = get_usable_models(models, feature_lists).select(
        PORTFOLIO, _weighted_recipes().alias("recipes")
    )
    inputs = F.transform(
        "recipes", lambda recipe: feature_value(F.col("scaled_lags"), recipe)
    )
    return sort_merge_join(complete_rows, terms).select(
        PORTFOLIO, "trade_date", "target", inputs.alias("inputs")
    )


def with_input_names(df: DataFrame, models: DataFrame) -> DataFrame:
    """Replace a model input's ``position`` with its 1-based ``input_no`` and ``feature`` name."""
    position = F.col("position")
    return (
        sort_merge_join(
            df.filter(position.isNotNull()), models.select(PORTFOLIO, "features")
        )
        .withColumns({"input_no": position + 1, "feature": F.col("features")[position]})
        .drop("position", "features")
    )


def compute_feature_contributions(
    scaled: DataFrame, feature_lists: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute each model input's contribution to the margin, given one scaled row per portfolio."""
    cells = build_input_cells(scaled, feature_lists, models)
    coefficient = F.col("recipe.coefficient")
    impact_window = Window.partitionBy(PORTFOLIO).orderBy(
        F.abs("contribution").desc(), "input_no"
    )
    return (
        with_input_names(cells, models)
        .select(
            PORTFOLIO,
            "input_no",
            F.col("trade_date").alias("forecast_date"),
            "feature",
            F.col("value").alias("feature_value"),
            coefficient,
            (coefficient * F.col("value")).alias("contribution"),
        )
        .withColumn("impact_rank", F.row_number().over(impact_window))
    )


def _weighted_recipes() -> Column:
    return F.zip_with(
        "positions",
        "coefficients",
        lambda position, weight: F.col("recipes")[position].withField(
            "coefficient", weight
        ),
    )


def _weighted_total() -> Column:
    total = F.sum(F.col("recipe.coefficient") * F.col("value"))
    return F.when(null_feature_count() == 0, F.coalesce(total, F.lit(0.0))).alias(
        "total"
    )


def _with_forecast(totals: DataFrame, models: DataFrame) -> DataFrame:
    model_details = models.select(
        PORTFOLIO, "intercept", "trained_on", "train_rows", "total_rows"
    )
    return (
        totals.join(model_details, PORTFOLIO)
        .withColumn("margin", F.col("intercept") + F.col("total"))
        .withColumns(forecast_columns())
        .drop("intercept", "total")
    )
