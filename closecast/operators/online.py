"""Online updates to saved models between training runs, one labelled date at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.arrays import collect_ordered
from closecast.functions.logistic import predicted_class, probability, weighted_sum
from closecast.functions.numeric import share
from closecast.operators.partitioning import sort_merge_join
from closecast.operators.scoring import get_usable_models
from closecast.settings import PORTFOLIO, PRODUCTION_C


def update_models(
    live_rows: DataFrame,
    feature_lists: DataFrame,
    models: DataFrame,
    rate: float = PRODUCTION_C,
) -> DataFrame:
    """Update each saved model with one SGD step per model table row, in date order.

    A step is ``rate * (label - probability) * x / (1 + rate * |x|^2 / 4)``. It minimises the
    weight change plus ``rate`` times an upper bound on the row's loss, so the default gives a new
    date the weight that it would have in training, and the effect of an outlier is bounded.

    ``online_accuracy`` scores each date before learning from it; ``frozen_accuracy`` scores the
    saved model on the same dates. A portfolio has at most one row per day since its training.
    """
    usable_models = get_usable_models(models, feature_lists).select(
        PORTFOLIO,
        "positions",
        F.array_prepend("coefficients", F.col("intercept")).alias("weights"),
    )
    inputs = F.array_prepend(
        F.transform("positions", lambda p: F.col("features")[p]), 1.0
    )
    x, label = F.col("inputs"), F.col("target")
    sample = F.struct(
        x, label, (rate / (1 + rate * weighted_sum(x, x) / 4)).alias("size")
    )
    initial_state = F.struct("weights", F.lit(0).cast("long").alias("right_rows"))
    saved_models = models.select(PORTFOLIO, "features", "coefficients", "intercept")
    return (
        sort_merge_join(live_rows, usable_models)
        .withColumn("inputs", inputs)
        .groupBy(PORTFOLIO)
        .agg(
            F.count("*").alias("updates"),
            F.max("trade_date").alias("last_date"),
            share(predicted_class(weighted_sum(F.col("weights"), x)) == label).alias(
                "frozen"
            ),
            collect_ordered(sample, "trade_date").alias("lessons"),
        )
        .transform(sort_merge_join, saved_models)
        .withColumn("weights", F.array_prepend("coefficients", F.col("intercept")))
        .withColumn("learnt", F.aggregate("lessons", initial_state, _sgd_step))
        .select(
            PORTFOLIO,
            "updates",
            "last_date",
            "features",
            F.slice("learnt.weights", 2, F.size("features")).alias("coefficients"),
            F.col("learnt.weights")[0].alias("intercept"),
            (F.col("learnt.right_rows") / F.col("updates")).alias("online_accuracy"),
            F.col("frozen").alias("frozen_accuracy"),
        )
    )


def _sgd_step(state: Column, lesson: Column) -> Column:
    def update_state(margin: Column) -> Column:
        scaled_error = lesson.size * (lesson.target - probability(margin))
        is_correct = (predicted_class(margin) == lesson.target).cast("long")
        return F.struct(
            F.zip_with(
                state.weights, lesson.inputs, lambda w, x: w + scaled_error * x
            ).alias("weights"),
            (state.right_rows + is_correct).alias("right_rows"),
        )

    # Wrap the margin in a single-element array to evaluate it once instead of once per weight.
    return F.transform(
        F.array(weighted_sum(state.weights, lesson.inputs)), update_state
    )[0]
