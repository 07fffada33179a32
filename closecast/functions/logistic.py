"""Expressions that convert a logistic regression margin into a forecast."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300


def weighted_sum(weights: Column, values: Column) -> Column:
    """Return the dot product of two arrays, summed in element order."""
    products = F.zip_with(weights, values, lambda weight, value: weight * value)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def probability(margin: Column) -> Column:
    """Return the probability of a higher close. Values below ``MIN_PROBABILITY`` become 0."""
    sigmoid = 1 / (1 + F.exp(-margin))
    return F.when(sigmoid < MIN_PROBABILITY, 0.0).otherwise(sigmoid)


def predicted_class(margin: Column) -> Column:
    """Return 1 for a strictly positive margin, null for a null margin, and 0 otherwise."""
    return (F.nanvl(margin, F.lit(0.0)) > 0).cast("long")


def forecast_columns() -> dict[str, Column]:
    """Return the ``probability`` and ``predicted`` columns, derived from ``margin``."""
    margin = F.col("margin")
    return {"probability": probability(margin), "predicted": predicted_class(margin)}
