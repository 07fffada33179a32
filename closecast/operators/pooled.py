"""A logistic regression model pooled over all portfolios, fitted by distributed Newton steps.

Each step is one pass in which every partition sums its loss, gradient and Hessian, and Spark
aggregates the partial sums. With 75 inputs the sums are under 6,000 numbers, and a few passes
replace the hundred or so that a quasi-Newton method needs on such highly collinear lags.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.logistic import predicted_class, weighted_sum
from closecast.numerics import logistic
from closecast.numerics.logistic import NotConverged
from closecast.operators.matrices import lag_series
from closecast.operators.scaling import has_all_inputs
from closecast.operators.splits import is_early
from closecast.settings import (
    LAG_COUNT,
    LAG_DEPTH,
    MEASURES,
    PRODUCTION_C,
    SLOT_COLUMNS,
)

# The pooled model's inputs are named by slot, since the symbols differ between portfolios.
INPUT_NAMES = [
    f"{measure}_{slot}_L{k}"
    for slot in SLOT_COLUMNS
    for measure in MEASURES
    for k in range(1, LAG_DEPTH + 1)
]

WEIGHT_COUNT = LAG_COUNT + 1
TOLERANCE = 1e-9
MAX_ITERATIONS = 100


def build_pooled_dataset(scaled: DataFrame) -> DataFrame:
    """Keep rows with all measures and lags, flagging each portfolio's earliest as ``training``."""
    complete_rows = scaled.filter(has_all_inputs())
    return complete_rows.select(is_early().alias("training"), "target", "scaled_lags")


def fit_pooled(dataset: DataFrame, c: float = PRODUCTION_C) -> DataFrame:
    """Fit the L2-regularised model with a penalised intercept.

    Returns one row, or none if the training set lacks either class. ``dataset`` is scanned once
    per iteration, so it should be materialised first.
    """
    is_training = F.col("training")
    label = F.col("target")
    weights, objective = _minimise(
        dataset.filter(is_training).select(label, "scaled_lags"), c
    )
    intercept = F.lit(float(weights[0]))
    coefficients = F.lit(weights[1:].tolist())
    margin = intercept + weighted_sum(coefficients, F.col("scaled_lags"))
    is_correct = F.col("right")
    return (
        dataset.select(
            is_training, label, (predicted_class(margin) == label).alias("right")
        )
        .groupBy(is_training, label, is_correct)
        .count()
        .agg(
            _rows(is_training).alias("train_rows"),
            _rows(~is_training).alias("test_rows"),
            F.lit(INPUT_NAMES).alias("features"),
            coefficients.alias("coefficients"),
            intercept.alias("intercept"),
            F.lit(objective).alias("objective"),
            F.try_divide(_rows(is_training & is_correct), _rows(is_training)).alias(
                "train_accuracy"
            ),
            F.try_divide(_rows(~is_training & is_correct), _rows(~is_training)).alias(
                "test_accuracy"
            ),
            _rows(is_training & (label == 1)).alias("rises"),
        )
        .filter((F.col("rises") > 0) & (F.col("rises") < F.col("train_rows")))
        .drop("rises")
    )


def _rows(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _minimise(dataset: DataFrame, c: float) -> tuple[np.ndarray, float]:
    weights = np.zeros(WEIGHT_COUNT)
    step = np.zeros(WEIGHT_COUNT)
    objective = np.inf
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _loss_derivatives(dataset, trial_weights)
        trial_objective = float(trial_weights @ trial_weights / 2 + c * loss)
        if trial_objective >= objective:
            step /= 2
            continue
        weights = trial_weights
        objective = trial_objective
        objective_gradient = weights + c * gradient
        step = np.linalg.solve(np.eye(WEIGHT_COUNT) + c * hessian, -objective_gradient)
        if -objective_gradient @ step <= TOLERANCE * objective:
            return weights, objective
    raise NotConverged("pooled model")


def _loss_derivatives(
    dataset: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    size = 1 + WEIGHT_COUNT + WEIGHT_COUNT**2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            design = logistic.with_intercept(lag_series(batch))
            labels = batch["target"].to_numpy()
            margins = weights @ design
            residuals, curvatures = logistic.loss_derivatives(margins, labels)
            loss = logistic.log_loss(margins, labels)
            gradient = design @ residuals
            hessian = logistic.loss_hessian(design, curvatures)
            sums += np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch({"entry": np.arange(size, dtype=np.int64), "part": sums})

    partial_sums = dataset.mapInArrow(sum_partition, "entry bigint, part double")
    totals = partial_sums.groupBy("entry").agg(F.sum("part").alias("total")).toArrow()
    sums = np.zeros(size)
    sums[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    return (
        sums[0],
        sums[1 : 1 + WEIGHT_COUNT],
        sums[1 + WEIGHT_COUNT :].reshape(WEIGHT_COUNT, WEIGHT_COUNT),
    )
