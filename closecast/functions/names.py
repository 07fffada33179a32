"""Naming conventions for panel columns, lags and derived features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecast.settings import LAG_DEPTH, MEASURES, SEED_COUNT, SLOT_COLUMNS

# Characters stripped from a symbol before it is used in a column name.
INVALID_NAME_CHARS_PATTERN = "[^a-zA-Z_]"

# Derived features are named feature_<formula>_<seed>.
DERIVED_NAME_PATTERN = r"\Afeature_[123]_(0|[1-9][0-9]{0,8})\z"


def slot_symbols() -> Column:
    """Return a portfolio's five symbols in slot order."""
    return F.array(*SLOT_COLUMNS)


def sanitize_symbol(symbol: Column) -> Column:
    """Strip everything except ASCII letters and underscores: ``^AB40.x`` becomes ``ABx``."""
    return F.regexp_replace(symbol, INVALID_NAME_CHARS_PATTERN, "")


def column_name(measure: Column, symbol: Column) -> Column:
    """Build the column name for a symbol's measure, such as ``Close_ABC``."""
    return F.concat_ws("_", measure, sanitize_symbol(symbol))


def lag_names() -> Column:
    """Return a portfolio's lag names, such as ``Close_ABC_L2``, ordered by lag index."""
    templates = F.lit(
        [f"{m}_?_L{k}" for m in MEASURES for k in range(1, LAG_DEPTH + 1)]
    )
    names_per_slot = F.transform(
        F.transform(slot_symbols(), sanitize_symbol),
        lambda symbol: F.transform(
            templates, lambda name: F.replace(name, F.lit("?"), symbol)
        ),
    )
    return F.flatten(names_per_slot).alias("lag_names")


def lag_number(names: Column, feature_name: Column) -> Column:
    """Return the zero-based index of the lag with exactly this name, or null if there is none."""
    return (F.nullif(F.array_position(names, feature_name), F.lit(0)) - 1).cast("int")


def derived_name(formula: Column, seed: Column) -> Column:
    """Build the name of a derived feature, such as ``feature_2_907``."""
    return F.concat_ws("_", F.lit("feature"), formula, seed)


def parse_derived_name(feature_name: Column) -> tuple[Column, Column]:
    """Extract the formula and seed from a derived feature name. Both are null for other names."""
    formula = F.substring(feature_name, len("feature_") + 1, 1).try_cast("int")
    seed = F.substring_index(feature_name, "_", -1).try_cast("int")
    is_valid = F.when(feature_name.rlike(DERIVED_NAME_PATTERN), seed) < SEED_COUNT
    return F.when(is_valid, formula), F.when(is_valid, seed)
