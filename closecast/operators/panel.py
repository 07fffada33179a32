"""Date alignment of each portfolio's five time series.

A *panel* has one row for each date on which all five symbols have a bar. Its length is bounded by
the number of dates, so later steps can sort it or load it in one task regardless of market size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.names import slot_symbols
from closecast.operators.partitioning import is_broadcast_enabled, salted_join
from closecast.operators.portfolios import (
    get_accepted_portfolios,
    rejection_reason,
    explode_slots,
)
from closecast.settings import (
    LAG_DEPTH,
    MEASURE_COLUMNS,
    MEASURES,
    PORTFOLIO,
    SLOT_COLUMNS,
    TARGET_SLOT,
)

ALL_SLOTS_MASK = (1 << len(SLOT_COLUMNS)) - 1

# Maximum number of referenced symbols to broadcast.
MAX_BROADCAST_SYMBOLS = 1_000_000


def get_slot_columns(slot: int) -> list[str]:
    """Return the panel column names for one slot: ``open_<slot>`` to ``volume_<slot>``."""
    return [f"{measure.lower()}_{slot}" for measure in MEASURES]


PANEL_COLUMNS = [
    name for slot in range(len(SLOT_COLUMNS)) for name in get_slot_columns(slot)
]


def prune_unused_symbols(bars: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Drop bars that no portfolio references, ahead of date assignment, sorting and shuffling.

    Without a broadcast this would cost a shuffle, so they are left for :func:`align_bars` to drop.
    """
    used_symbols = explode_slots(portfolios).select("symbol")
    if (
        not is_broadcast_enabled(bars.sparkSession)
        or used_symbols.count() > MAX_BROADCAST_SYMBOLS
    ):
        return bars
    return bars.join(F.broadcast(used_symbols.distinct()), "symbol", "left_semi")


def align_bars(
    bars: DataFrame,
    portfolios: DataFrame,
    key: str = PORTFOLIO,
    target_only: bool = False,
) -> DataFrame:
    """Build the panels of all accepted portfolios from current bars, partitioned by ``key``.

    A bar counts even if its measures are null. If ``portfolios`` has a ``trade_date`` column, each
    of its rows selects only that date; an ``as_of`` column selects the dates before it. With
    ``target_only``, the indices still determine the dates, but their measures are omitted.

    The shuffle by ``key`` is the last one that panel rows need: the pivot, the lag windows and the
    joins with saved artifacts all reuse its partitioning.
    """
    date_columns = ["trade_date"] if "trade_date" in portfolios.columns else []
    as_of_columns = ["as_of"] if "as_of" in portfolios.columns else []
    slots = explode_slots(
        get_accepted_portfolios(portfolios), key, *date_columns, *as_of_columns
    )
    bar_measures = bars.select("symbol", "trade_date", *MEASURE_COLUMNS)
    joined = salted_join(slots, bar_measures, ["symbol", *date_columns], key)
    if as_of_columns:
        joined = joined.filter(F.col("trade_date") < F.col("as_of"))
    if target_only:
        is_target = F.col("slot") == TARGET_SLOT
        joined = joined.withColumns(
            {name: F.when(is_target, F.col(name)) for name in MEASURE_COLUMNS}
        )
    pivot_exprs = [
        F.expr(f"max({measure}) FILTER (WHERE slot = {slot}) AS {name}")
        for slot in ([TARGET_SLOT] if target_only else range(len(SLOT_COLUMNS)))
        for measure, name in zip(MEASURE_COLUMNS, get_slot_columns(slot))
    ]
    # Without an explicit count, AQE sizes partitions by bytes rather than downstream compute cost.
    # It coalesces these small rows into long-running tasks, even if a later step repartitions them.
    num_partitions = int(joined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        (
            joined.repartition(key)
            if date_columns or target_only
            else joined.repartition(num_partitions, key)
        )
        .groupBy(key, "trade_date")
        .agg(F.count("*").alias("bars"), *pivot_exprs)
        .filter(F.col("bars") == len(SLOT_COLUMNS))
        .drop("bars")
    )


def select_target_prices(panel: DataFrame) -> DataFrame:
    """Return the price table: the target's unscaled measures on every panel date."""
    measures = [
        F.col(c).alias(name)
        for c, name in zip(get_slot_columns(TARGET_SLOT), MEASURE_COLUMNS)
    ]
    return panel.select(PORTFOLIO, "trade_date", *measures)


def get_panel_dates(bars: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return the portfolio and date of each panel row without reading any measure columns."""
    presence = _build_presence_mask(bars, get_accepted_portfolios(portfolios))
    return presence.filter(F.col("present") == ALL_SLOTS_MASK).drop("present")


def find_incomplete_dates(bars: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Find the dates on which some but not all symbols have a bar, and list the missing symbols."""
    accepted = get_accepted_portfolios(portfolios)
    incomplete_dates = _build_presence_mask(bars, accepted).filter(
        F.col("present") != ALL_SLOTS_MASK
    )
    return incomplete_dates.join(accepted, PORTFOLIO).select(
        PORTFOLIO,
        "trade_date",
        _missing_symbols().alias("missing_symbols"),
        (F.bit_get("present", F.lit(TARGET_SLOT)) == 1).alias("target_traded"),
    )


def check_portfolio_readiness(bars: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Report whether each portfolio can be aligned and lagged, with the reason if it cannot."""
    coverage = (
        _build_presence_mask(bars, portfolios)
        .groupBy(PORTFOLIO)
        .agg(
            F.bit_or("present").alias("present"),
            F.count_if(F.col("present") == ALL_SLOTS_MASK).alias("shared_dates"),
        )
    )
    reason = rejection_reason()
    coverage_issue = F.when(F.col("present") != ALL_SLOTS_MASK, "missing_symbol").when(
        F.col("shared_dates") <= LAG_DEPTH, "too_short"
    )
    return (
        portfolios.join(coverage, PORTFOLIO, "left")
        .fillna(0, ["present", "shared_dates"])
        .select(
            PORTFOLIO,
            F.coalesce(reason, coverage_issue, F.lit("ok")).alias("status"),
            _missing_symbols().alias("missing_symbols"),
            F.when(reason.isNull(), F.col("shared_dates"))
            .otherwise(0)
            .alias("panel_rows"),
        )
    )


def _build_presence_mask(bars: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Build the bitmask ``present`` of the slots that have a bar, per portfolio and date."""
    return (
        salted_join(
            explode_slots(portfolios),
            bars.select("symbol", "trade_date"),
            ["symbol"],
            PORTFOLIO,
        )
        .repartition(PORTFOLIO)
        .groupBy(PORTFOLIO, "trade_date")
        .agg(F.expr("bit_or(shiftleft(1, slot))").alias("present"))
    )


def _missing_symbols() -> Column:
    return F.filter(slot_symbols(), lambda _, slot: F.bit_get("present", slot) == 0)
