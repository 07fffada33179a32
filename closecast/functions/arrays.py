"""Helpers for the numeric arrays that hold a row's measures, lags and features."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecast.functions.numeric import finite_or_null, is_finite


def has_no_missing_values(values: Column) -> Column:
    """Check that the array contains no null or NaN elements.

    ``array_contains`` returns null when it finds a null and no match, so one compiled loop checks
    for both. This is several times faster than ``exists`` with a lambda.
    """
    return F.array_contains(values, math.nan).eqNullSafe(False)


def nullify_non_finite_entries(values: Column) -> Column:
    """Replace NaN and infinite elements with null. Arrays without any are returned unchanged."""
    all_finite = is_finite(F.array_max(values)) & is_finite(F.array_min(values))
    return F.when(all_finite, values).otherwise(F.transform(values, finite_or_null))


def codegen_array(sql_exprs: Iterable[str]) -> Column:
    """Build a large array from SQL expressions using codegen. A lambda body would be interpreted.

    Whole-stage codegen would emit a single method too large for the JIT compiler. A no-op lambda
    over an empty array excludes the projection from it, so Spark splits the code into short methods.
    """
    codegen_barrier = "filter(cast(array() AS array<double>), entry -> true)"
    return F.expr(f"concat(array({', '.join(sql_exprs)}), {codegen_barrier})")


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive expression.

    Catalyst pushes a filter through a projection by inlining the projected expressions into it.
    It never does so with the output of a generator.
    """
    return F.explode(F.array(expression))


def collect_ordered(value: Column | str, sort_key: Column | str) -> Column:
    """Collect a group's values into an array ordered by ``sort_key``. For bounded groups only."""
    value, sort_key = (F.col(c) if isinstance(c, str) else c for c in (value, sort_key))
    return F.sort_array(
        F.collect_list(F.struct(sort_key.alias("order"), value.alias("value")))
    ).value
