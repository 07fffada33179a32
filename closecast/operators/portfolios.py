"""Portfolio symbol validation and the column names derived from the symbols."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.names import (
    sanitize_symbol,
    column_name,
    lag_names,
    slot_symbols,
)
from closecast.operators.partitioning import sort_merge_join
from closecast.settings import MEASURES, PORTFOLIO, SLOT_COLUMNS


def rejection_reason() -> Column:
    """Return the reason a portfolio's column names collide, or null if they are unique."""
    has_duplicates = _has_repeats(slot_symbols())
    return F.when(has_duplicates, "repeated_symbol").when(
        _has_name_collision(), "name_clash"
    )


def _has_name_collision() -> Column:
    return _has_repeats(F.transform(slot_symbols(), sanitize_symbol))


def _has_repeats(symbols: Column) -> Column:
    return F.size(F.array_distinct(symbols)) < len(SLOT_COLUMNS)


def get_accepted_portfolios(portfolios: DataFrame) -> DataFrame:
    """Return the portfolios whose five symbols map to five distinct column names."""
    return portfolios.filter(~_has_name_collision())


def get_rejected_portfolios(portfolios: DataFrame) -> DataFrame:
    """Return the portfolios whose column names collide, with their symbols and rejection reason."""
    return portfolios.filter(_has_name_collision()).select(
        PORTFOLIO, slot_symbols().alias("symbols"), rejection_reason().alias("reason")
    )


def explode_slots(portfolios: DataFrame, *columns: str) -> DataFrame:
    """Explode each portfolio into five ``(slot, symbol)`` rows, keeping its id or ``columns``."""
    symbols = F.posexplode(slot_symbols()).alias("slot", "symbol")
    return portfolios.select(*(columns or [PORTFOLIO]), symbols)


def count_portfolios_per_symbol(portfolios: DataFrame) -> DataFrame:
    """Count the portfolios that reference each symbol."""
    used_symbols = portfolios.select(
        F.explode(F.array_distinct(slot_symbols())).alias("symbol")
    )
    return used_symbols.groupBy("symbol").agg(F.count("*").alias("portfolio_count"))


def with_lag_names(
    df: DataFrame, portfolios: DataFrame, key: str = PORTFOLIO
) -> DataFrame:
    """Add the ``lag_names`` array column, dropping rows with no matching portfolio."""
    return sort_merge_join(df, portfolios.select(key, lag_names()), key)


def column_names(portfolios: DataFrame) -> DataFrame:
    """List each portfolio's 25 panel column names, flagging collisions between slots."""
    symbol = F.col("symbol")
    matching_symbols = F.filter(
        "symbols", lambda other: sanitize_symbol(other) == sanitize_symbol(symbol)
    )
    slots = explode_slots(
        portfolios.withColumn("symbols", slot_symbols()), PORTFOLIO, "symbols"
    )
    return (
        slots.withColumn("clashes", F.size(matching_symbols) > 1)
        .withColumn("measure", F.explode(F.lit(list(MEASURES))))
        .withColumn("column_name", column_name(F.col("measure"), symbol))
        .select(PORTFOLIO, "slot", "measure", "symbol", "column_name", "clashes")
    )
