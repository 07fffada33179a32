"""Arithmetic and aggregates that return null when undefined, rather than NaN or an error."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and unscaling in double precision.

    ``bround`` works on the decimal digits instead and breaks some ties differently.
    """
    factor = 10.0**decimals
    return F.rint(value * factor) / factor


def share(condition: Column, row_filter: Column | None = None) -> Column:
    """Return the fraction of a group's rows that meet the condition, or null if it has no rows."""
    indicator = condition.cast("double")
    return F.avg(indicator if row_filter is None else F.when(row_filter, indicator))


def mean_and_stddev(
    value: Column, window: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return aggregates for the mean and population standard deviation of the non-null values.

    A constant column yields exactly that constant and exactly 0, regardless of partitioning.
    """
    aggregates = [agg_fn(value) for agg_fn in (F.min, F.max, F.avg, F.stddev_pop)]
    min_value, max_value, mean, stddev = (
        a if window is None else a.over(window) for a in aggregates
    )
    is_constant = min_value == max_value
    return F.when(is_constant, min_value).otherwise(mean), F.when(
        is_constant, 0.0
    ).otherwise(stddev)


def correlation_with_label(value: Column, label: Column) -> Column:
    """Return an aggregate for the Pearson correlation of non-null values with a 0/1 label.

    The result is null if either side is constant, where ``corr`` would fail under ANSI mode.
    """
    positive_rate = F.avg(label)
    stddev_product = F.stddev_pop(value) * F.sqrt(positive_rate * (1 - positive_rate))
    correlation = F.try_divide(F.covar_pop(value, label), stddev_product)
    return F.when(F.min(value) < F.max(value), finite_or_null(correlation))
