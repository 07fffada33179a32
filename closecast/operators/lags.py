"""Lag features and the direction label. Offsets are in panel rows, not calendar days."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecast.functions.arrays import codegen_array, has_no_missing_values
from closecast.operators.panel import PANEL_COLUMNS
from closecast.settings import LAG_DEPTH, PORTFOLIO, TARGET_SLOT


def date_window(key: str = PORTFOLIO) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by trade date."""
    return Window.partitionBy(key).orderBy("trade_date")


def add_lags_and_label(panel: DataFrame, key: str = PORTFOLIO) -> DataFrame:
    """Add the label and an array of 75 ``lags``, indexed by lag number, to each panel row.

    ``target`` is 1 if the target closed strictly above its ``previous_close``, else 0. It refers
    to the row's own date. ``panel_row`` is a zero-based row number, and ``measured`` flags rows
    that have all 25 of their own measures.
    """
    window = date_window(key)
    close = F.col(f"close_{TARGET_SLOT}")
    lagged = panel.select(
        key, "trade_date", close.alias("close_price"), _measures_array()
    ).withColumns(
        {
            "panel_row": F.row_number().over(window) - 1,
            "previous_close": F.lag("close_price").over(window),
            **_lagged_measures(window, nearest=1),
        }
    )
    closed_higher = F.coalesce(
        F.col("close_price") > F.col("previous_close"), F.lit(False)
    )
    return lagged.select(
        key,
        "trade_date",
        "panel_row",
        has_no_missing_values(F.col("measures")).alias("measured"),
        "close_price",
        "previous_close",
        closed_higher.cast("long").alias("target"),
        _lags_array(),
    )


def next_session_lags(panel: DataFrame) -> DataFrame:
    """Return each portfolio's lags for the next trading session, keyed by its last panel date."""
    window = date_window()
    lagged = panel.select(PORTFOLIO, "trade_date", _measures_array()).withColumns(
        {
            "rows_so_far": F.row_number().over(window),
            "next_date": F.lead("trade_date").over(window),
            **_lagged_measures(window, nearest=0),
        }
    )
    is_latest_with_history = F.col("next_date").isNull() & (
        F.col("rows_so_far") >= LAG_DEPTH
    )
    return lagged.filter(is_latest_with_history).select(
        PORTFOLIO, "trade_date", _lags_array()
    )


def _measures_array() -> Column:
    return F.array(*PANEL_COLUMNS).alias("measures")


def _lagged_measures(window: WindowSpec, nearest: int) -> dict[str, Column]:
    null_measures = F.array_repeat(F.lit(None).cast("double"), len(PANEL_COLUMNS))
    return {
        f"earlier_{k}": F.coalesce(
            F.lag("measures", nearest + k).over(window), null_measures
        )
        for k in range(LAG_DEPTH)
    }


def _lags_array() -> Column:
    lag_exprs = (
        f"earlier_{k}[{n}]" for n in range(len(PANEL_COLUMNS)) for k in range(LAG_DEPTH)
    )
    return codegen_array(lag_exprs).alias("lags")
