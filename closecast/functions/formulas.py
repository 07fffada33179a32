"""Formulas that derive a feature from three scaled lags.

A *recipe* is the specification of one feature: a formula ID and the indices of its input lags.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecast.functions.numeric import is_finite

INPUT_LAGS = ("a_lag", "b_lag", "c_lag")
RECIPE_FIELDS = ("formula", *INPUT_LAGS)

PLAIN_LAG, POSITION, WEIGHTED_SPREAD, SPREAD_RATIO = range(4)

# The division function is passed in so that each formula works on both Spark columns and NumPy
# arrays.
FORMULAS = {
    PLAIN_LAG: lambda a, b, c, divide: a,
    POSITION: lambda a, b, c, divide: divide(c - b, a - b),
    WEIGHTED_SPREAD: lambda a, b, c, divide: (a - b) * c,
    SPREAD_RATIO: lambda a, b, c, divide: divide(a - c, b - c),
}

# No formula can overflow if its inputs are below this limit and its divisor is above the reciprocal.
MAX_SAFE_MAGNITUDE = 1e100


def feature_value(scaled_lags: Column, recipe: Column) -> Column:
    """Evaluate a recipe. Return null for a null input, a zero denominator or a null formula.

    The result may overflow; callers decide where it is cheapest to check for that.
    """
    a, b, c = (scaled_lags[recipe[lag]] for lag in INPUT_LAGS)
    first_case, *other_cases = (
        (recipe.formula == formula_id, formula(a, b, c, F.try_divide))
        for formula_id, formula in FORMULAS.items()
    )
    return reduce(lambda acc, case: acc.when(*case), other_cases, F.when(*first_case))


def divisor_lag_pairs(recipes: Column) -> Column:
    """Return the two lags whose difference is the divisor of each possibly undefined recipe."""

    def to_lag_pair(recipe: Column) -> Column:
        right_lag = F.when(recipe.formula == POSITION, recipe.a_lag).otherwise(
            recipe.c_lag
        )
        return F.struct(recipe.b_lag.alias("left"), right_lag.alias("right"))

    def may_be_undefined(recipe: Column) -> Column:
        return recipe.formula.isNull() | recipe.formula.isin(POSITION, SPREAD_RATIO)

    return F.transform(F.filter(recipes, may_be_undefined), to_lag_pair)


def all_defined(scaled_lags: Column, recipes: Column, divisor_lags: Column) -> Column:
    """Check whether every recipe evaluates to a finite value on a row with no missing lags.

    A divisor check short-circuits nearly every row. Recipes are evaluated only for the rest.
    """

    def is_safe_divisor(pair: Column) -> Column:
        abs_divisor = F.abs(scaled_lags[pair.left] - scaled_lags[pair.right])
        return abs_divisor > 1 / MAX_SAFE_MAGNITUDE

    in_safe_range = (
        F.greatest(F.array_max(scaled_lags), -F.array_min(scaled_lags))
        < MAX_SAFE_MAGNITUDE
    )
    all_finite = F.forall(
        recipes, lambda recipe: is_finite(feature_value(scaled_lags, recipe))
    )
    return (
        (in_safe_range & F.forall(divisor_lags, is_safe_divisor)) | all_finite
    ).eqNullSafe(True)
