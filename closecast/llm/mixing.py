"""Mix sources according to a time-varying curriculum, using only built-in Spark functions.

Training runs from position 0 to 1. A *schedule* gives a source's weight at evenly spaced positions,
with linear interpolation between them. The integral of that curve sets the source's share of the
budget, and its cumulative integral gives how much of that share is consumed by each position. A
source's documents are shuffled into a seeded order that repeats every epoch. Each is placed where
the cumulative demand reaches its midpoint, and the mix is the documents sorted by that position.

Schedules are a DataFrame of ``source`` and ``weights``, so any number of sources is supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm import corpus
from closecast.operators.partitioning import salted_join, task_count

_TRAINING_ORDER = ("position", "row.source")


@dataclass(frozen=True)
class MixBudget:
    """Target mix size of ``share`` times the corpus, with each source capped at ``max_epochs``."""

    share: float = 1.0
    max_epochs: float = 1.0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "A budget needs a share of 0 or more and a positive number of epochs."
            )


def assign_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    weights = F.get(schedule_array, (F.col("rank") % len(schedules)).cast("int"))
    return _add_row_numbers(sources, "rank", order).select(
        "source", weights.alias("weights")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    schedules: DataFrame,
    budget: MixBudget,
    seed: int = 0,
) -> DataFrame:
    """Return each input ``row`` with its ``size``, ``source_size``, ``target``, ``taken`` and
    training ``positions``.

    Documents are sampled whole, so a source ends within half a document of its target. Targets are
    capped at the epoch limit, and the excess is redistributed to other sources by weight. Null is
    treated as a regular source. Sources without a schedule or weight, and documents whose size is
    null or 0, are never sampled. Duplicate rows are adjacent in their source's order. The result
    does not depend on input order or partitioning.
    """
    # Split each source into buckets so that no task aggregates or sorts an entire source.
    n_buckets = task_count(docs.sparkSession)
    hash_columns = (corpus.quoted_column(name).cast("string") for name in docs.columns)
    sort_key = F.xxhash64(F.lit(seed), *hash_columns)
    bucketed = docs.select(
        F.struct("*").alias("row"),
        _source_key(),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        sort_key.alias("ticket"),
    ).withColumn(
        "stretch", F.shiftright(F.shiftrightunsigned("ticket", 32) * n_buckets, 32)
    )

    bucket_sizes = corpus.store(
        bucketed.groupBy("source_key", "stretch").agg(F.sum("size").alias("total"))
    )
    bucket_window = Window.partitionBy("source_key").orderBy("stretch")
    offsets = bucket_sizes.withColumn(
        "start", F.sum("total").over(bucket_window) - F.col("total")
    )
    targets = salted_join(
        offsets,
        _compute_source_targets(bucket_sizes, schedules, budget),
        ["source_key"],
        "stretch",
    )

    cumulative_window = (
        Window.partitionBy("source_key", "stretch")
        .orderBy("ticket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = (
        F.col("start") + F.sum("size").over(cumulative_window) - F.col("size") / 2
    )
    rows = bucketed.join(targets, ["source_key", "stretch"]).withColumn(
        "middle", midpoint
    )

    epochs = F.sequence(F.lit(0), F.lit(math.ceil(budget.max_epochs) - 1))
    candidates = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    selected = F.filter(
        candidates, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected, lambda offset: _inverse_cdf(offset / F.col("target"))
    )
    return rows.withColumn("positions", positions).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.size("positions") * F.col("size")).alias("taken"),
        "positions",
    )


def mix(
    docs: DataFrame,
    size: Column,
    schedules: DataFrame,
    budget: MixBudget,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sample selected by :func:`plan_mix`, sorted into training order."""
    return sort_for_training(plan_mix(docs, size, schedules, budget, seed)).select(
        "row.*"
    )


def sort_for_training(plan: DataFrame) -> DataFrame:
    """Explode the plan to one ``row`` and ``size`` per sample, range-sorted by ``position``."""
    samples = plan.select("row", "size", F.explode_outer("positions").alias("position"))
    return samples.filter(F.col("position").isNotNull()).orderBy(*_TRAINING_ORDER)


def add_step_numbers(ordered: DataFrame) -> DataFrame:
    """Materialise the output of :func:`sort_for_training` and add a zero-based ``step`` column."""
    return _add_row_numbers(ordered, "step", *_TRAINING_ORDER)


def _add_row_numbers(df: DataFrame, output_col: str, *order: Column | str) -> DataFrame:
    """Add global row numbers using per-partition offsets. Requires range partitioning by ``order``."""
    partitioned = corpus.store(df.withColumn("range", F.spark_partition_id()))
    preceding_count = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias("start"))
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(*order))
        - 1
    )
    return (
        partitioned.join(offsets, "range")
        .withColumn(output_col, rank)
        .drop("range", "start")
    )


def _source_key() -> Column:
    """Build a null-safe join key from ``source`` in which null cannot collide with any name."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("source_key")


def _compute_source_targets(
    bucket_sizes: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return each source's size, target, ``weights`` and cumulative ``areas`` under its schedule."""
    source_sizes = bucket_sizes.groupBy("source_key").agg(
        F.sum("total").alias("source_size")
    )
    sources = corpus.store(
        source_sizes.join(_integrate_schedules(schedules), "source_key", "left")
    )
    weight = F.coalesce(F.try_element_at("areas", F.lit(-1)), F.lit(0.0))
    limit = F.col("source_size") * float(budget.max_epochs)

    # Redistribute the budget left by capped sources until no more sources reach their limit.
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= limit)
        remaining = F.sum("source_size") * float(budget.share) - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        new_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, limit))
        scale = new_scale


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add the cumulative integral at each knot.

    A single weight is a constant schedule. Null or negative weights are treated as 0.
    """
    clamped = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    knots = F.when(F.size(clamped) == 1, F.concat(clamped, clamped)).otherwise(clamped)
    curves = (
        schedules.filter(F.size("weights") > 0)
        .groupBy(_source_key())
        .agg(F.max(knots).alias("weights"))
    )
    weights = F.col("weights")
    n_segments = F.size("weights") - 1

    def append_area(areas: Column, knot: Column) -> Column:
        trapezoid = (weights[knot - 1] + weights[knot]) / (2 * n_segments)
        return F.array_append(areas, F.element_at(areas, -1) + trapezoid)

    initial = F.array(F.lit(0.0)).cast("array<double>")
    return curves.withColumn(
        "areas", F.aggregate(F.sequence(F.lit(1), n_segments), initial, append_area)
    )


def _inverse_cdf(share: Column) -> Column:
    """Return the position where a source reaches ``share`` of its target, for 0 < share < 1."""
    weights = F.col("weights")
    areas = F.col("areas")
    n_segments = F.size("weights") - 1
    target_area = share * F.element_at(areas, -1)
    knot = F.size(F.filter(areas, lambda cum_area: cum_area < target_area)) - 1
    residual = (target_area - areas[knot]) * n_segments
    height = weights[knot]
    slope = weights[knot + 1] - height
    # Solve height * x + slope * x^2 / 2 = residual in a form that also works for zero slope.
    root = (
        2
        * residual
        / (
            height
            + F.sqrt(F.greatest(height * height + 2 * slope * residual, F.lit(0.0)))
        )
    )
    return (knot + root) / n_segments
