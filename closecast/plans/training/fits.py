"""Fit and validate direction models on each portfolio's saved features.

These accuracies have look-ahead bias: features are ranked on all rows, and folds are also fitted
on later rows. Use walk-forward validation or leak-free training for unbiased estimates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.numerics.logistic import Setting
from closecast.operators import fitting, pooled, scaling
from closecast.operators.fitting import ALL_SETTINGS, PRODUCTION
from closecast.plans.market import Market
from closecast.settings import GRID_C, MODEL_INPUTS, PORTFOLIO, PRODUCTION_C
from closecast.sources import tables
from closecast.sources.folders import materialize, staging_folder
from closecast.sources.outputs import Outputs


def _fit_on_training_rows(
    market: Market, settings: list[Setting], inputs: int
) -> DataFrame:
    models = fitting.fit_models(
        market.manifested, market.entries, settings, inputs=inputs
    )
    return models.filter(F.col("status") == "ok")


def _run_cross_validation(
    market: Market, settings: list[Setting], inputs: int
) -> DataFrame:
    return fitting.cross_validate(market.manifested, market.entries, settings, inputs)


def fit_logistic_l2(
    spark: SparkSession,
    input_dir: str,
    c: float = PRODUCTION_C,
    inputs: int = MODEL_INPUTS,
) -> DataFrame:
    """Fit L2-regularised models on all training rows, with and without an intercept penalty."""
    settings = [Setting("l2", c, penalized) for penalized in (True, False)]
    return _fit_on_training_rows(Market(spark, input_dir), settings, inputs).select(
        PORTFOLIO,
        "intercept_penalized",
        "fit_rows",
        "features",
        "coefficients",
        "intercept",
        "objective",
    )


def fit_logistic_l1_path(
    spark: SparkSession, input_dir: str, inputs: int = MODEL_INPUTS
) -> DataFrame:
    """Fit sparse L1 models at each regularisation strength and list the selected features."""
    settings = [setting for setting in ALL_SETTINGS if setting.penalty == "l1"]
    return _fit_on_training_rows(Market(spark, input_dir), settings, inputs).select(
        PORTFOLIO,
        F.array_position(F.lit(list(GRID_C)), F.col("c")).cast("int").alias("c_no"),
        "intercept_penalized",
        "c",
        "fit_rows",
        "coefficients",
        "intercept",
        fitting.selected_inputs().alias("selected"),
        "objective",
    )


def cross_validate_folds(
    spark: SparkSession,
    input_dir: str,
    setting: Setting = PRODUCTION,
    inputs: int = MODEL_INPUTS,
) -> DataFrame:
    """Run four-fold cross-validation and return the metrics for each held-out fold."""
    folds = _run_cross_validation(Market(spark, input_dir), [setting], inputs)
    return folds.filter(F.col("train_rows") >= len(fitting.FOLDS)).select(
        PORTFOLIO, "fold", "fit_rows", "held_rows", "status", "objective", "accuracy"
    )


def final_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    setting: Setting = PRODUCTION,
    inputs: int = MODEL_INPUTS,
    keep: str = "last",
) -> DataFrame:
    """Cross-validate one setting, save one fold's model and metrics, and return the stored table.

    ``keep`` is ``last`` for the last fold regardless of score, or ``best`` for the top-scoring fold.
    """
    models = fitting.kept_models(
        _run_cross_validation(Market(spark, input_dir), [setting], inputs), keep=keep
    )
    return Outputs(spark, output_dir).replace(tables.FITTED_MODELS, models)


def best_fold_model(
    spark: SparkSession,
    input_dir: str,
    setting: Setting = PRODUCTION,
    inputs: int = MODEL_INPUTS,
) -> DataFrame:
    """Compare the best fold's model with the last fold's model on the test set."""
    return fitting.compare_best_fold(
        _run_cross_validation(Market(spark, input_dir), [setting], inputs)
    )


def tune_penalty_settings(
    spark: SparkSession, input_dir: str, inputs: int = MODEL_INPUTS
) -> DataFrame:
    """Tune each portfolio's penalty type, strength and intercept penalty by cross-validation."""
    return fitting.choose_settings(
        _run_cross_validation(Market(spark, input_dir), list(ALL_SETTINGS), inputs)
    )


def walk_forward_validation(
    spark: SparkSession, input_dir: str, c: float = PRODUCTION_C
) -> DataFrame:
    """Evaluate monthly retraining: fit on all earlier dates and score the following month."""
    market = Market(spark, input_dir)
    return fitting.walk_forward(market.manifested, market.entries, c)


def pooled_direction_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    c: float = PRODUCTION_C,
) -> DataFrame:
    """Fit and save a fallback model on all portfolios' scaled lags, for stocks without a model."""
    lagged = Market(spark, input_dir).lagged
    dataset = pooled.build_pooled_dataset(
        scaling.scale_lags(lagged, scaling.fit_scalers(lagged))
    )
    with staging_folder(spark) as staging:
        model = pooled.fit_pooled(materialize(dataset, staging), c)
        return (
            Outputs(spark, output_dir)
            .replace(tables.POOLED_MODEL, model)
            .drop("features")
        )
