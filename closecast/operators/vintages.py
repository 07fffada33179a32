"""Point-in-time panels for each date on which bars were downloaded.

Each download date is a *run*, numbered from 0. A *vintage* is a version of a row that is valid
from run ``since`` (inclusive) to run ``until`` (exclusive). Most rows have one or two vintages, so
features are computed on little more than a single copy of the history. Only dates and scores are
replicated per run, and the replicated rows are never shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.dates import in_trailing_window, local_date
from closecast.operators import trailing
from closecast.operators.bars import BAR_KEY, dated_bars, version_struct
from closecast.operators.changes import ROW_KEY
from closecast.operators.evaluation import accuracies
from closecast.operators.lags import add_lags_and_label
from closecast.operators.panel import PANEL_COLUMNS, get_slot_columns
from closecast.operators.partitioning import (
    sort_merge_join,
    salted_join,
    repartition_by_cores,
)
from closecast.operators.portfolios import get_accepted_portfolios, explode_slots
from closecast.settings import (
    HISTORY_START,
    LAG_DEPTH,
    MEASURE_COLUMNS,
    PORTFOLIO,
    SLOT_COLUMNS,
    TARGET_SLOT,
)


def run_date() -> Column:
    """Return the UTC date on which a bar was downloaded."""
    return local_date(F.col("fetched_at"), F.lit("UTC")).alias("run_date")


def build_panel_vintages(
    raw_bars: DataFrame, portfolios: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Build all vintages of each panel row, skipping downloads that change no measure."""
    since = (
        (F.array_position(_run_dates_array(run_dates), run_date()) - 1)
        .cast("int")
        .alias("since")
    )
    previous_measures = F.lag("measures").over(
        Window.partitionBy(BAR_KEY).orderBy("since")
    )
    changes = (
        dated_bars(raw_bars, HISTORY_START)
        .groupBy(*BAR_KEY, since)
        .agg(
            F.max(version_struct()).dropFields("fetched_at", "bar_id").alias("measures")
        )
        .withColumn("differs", ~F.col("measures").eqNullSafe(previous_measures))
        .filter("differs")
    )

    slots = range(len(SLOT_COLUMNS))
    history_window = Window.partitionBy(ROW_KEY).orderBy("since")
    latest_bars = [
        F.last(F.when(F.col("slot") == slot, F.col("measures")), True) for slot in slots
    ]
    measure_cols = [
        F.col("bars")[slot][measure].alias(name)
        for slot in slots
        for measure, name in zip(MEASURE_COLUMNS, get_slot_columns(slot))
    ]
    return (
        salted_join(
            explode_slots(get_accepted_portfolios(portfolios)),
            changes,
            ["symbol"],
            PORTFOLIO,
        )
        .repartition(PORTFOLIO)
        .withColumn("bars", F.array(*(bar.over(history_window) for bar in latest_bars)))
        .withColumn(
            "until", F.lead("since", default=len(run_dates)).over(history_window)
        )
        .filter(
            F.forall("bars", lambda bar: bar.isNotNull())
            & (F.col("since") < F.col("until"))
        )
        .select(*ROW_KEY, "since", "until", *measure_cols)
    )


def build_lagged_vintages(panels: DataFrame, run_count: int) -> DataFrame:
    """Build lagged rows, with a vintage for each run that changed the row or any of the prior three.

    The output ``trade_date`` is a struct of ``since``, ``day`` and ``until``, which the scaling and
    scoring operators pass through like a plain date.
    """
    run_window = Window.partitionBy(PORTFOLIO, "run").orderBy("trade_date")
    any_changed = F.bool_or(F.col("since") == F.col("run"))
    descending_window = Window.partitionBy(ROW_KEY).orderBy(F.desc("run"))
    later_runs_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_change = F.min(F.when(F.col("stale"), F.col("run"))).over(later_runs_window)
    required_rows = (
        _explode_runs(
            repartition_by_cores(panels.select(*ROW_KEY, "since", "until"), PORTFOLIO)
        )
        .withColumns(
            {
                "stale": any_changed.over(run_window.rowsBetween(-LAG_DEPTH, 0)),
                "needed": any_changed.over(
                    run_window.rowsBetween(-LAG_DEPTH, LAG_DEPTH)
                ),
                "has_lags": F.row_number().over(run_window) > LAG_DEPTH,
            }
        )
        .filter("needed")
        .withColumn("until", F.coalesce(next_change, F.lit(run_count)))
    )
    # Sorting by run and day places each stale row right after its lag source rows in that run.
    until = F.when(F.col("stale") & F.col("has_lags"), F.col("until")).alias("until")
    sort_key = F.struct(
        F.col("run").alias("since"), F.col("trade_date").alias("day"), until
    )
    # Join the sort keys as one map per portfolio, so the measures are shuffled only once.
    vintage_id = F.unix_date("trade_date").cast("long") * run_count + F.col("since")
    sort_key_maps = (
        required_rows.groupBy(PORTFOLIO, vintage_id.alias("vintage"))
        .agg(F.collect_list(sort_key).alias("moments"))
        .groupBy(PORTFOLIO)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("vintage", "moments"))).alias(
                "moments"
            )
        )
    )
    exploded_key = F.explode(F.col("moments")[vintage_id]).alias("trade_date")
    lag_inputs = sort_merge_join(
        repartition_by_cores(panels, PORTFOLIO), sort_key_maps
    ).select(PORTFOLIO, exploded_key, *PANEL_COLUMNS)
    return add_lags_and_label(lag_inputs).filter(F.col("trade_date.until").isNotNull())


def forecasts_by_run(scores: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Aggregate scored vintages into accuracies and the latest forecast per run since training."""
    vintages = scores.select("*", "trade_date.*").drop("trade_date")
    row_no = (
        F.row_number().over(Window.partitionBy(PORTFOLIO, "run_date").orderBy("day"))
        - 1
    )
    return (
        _explode_run_dates(vintages, run_dates)
        .filter(F.col("run_date") >= F.col("trained_on"))
        .withColumn("row_no", row_no)
        .groupBy(PORTFOLIO, "run_date")
        .agg(
            *(accuracy.alias(name) for name, accuracy in accuracies().items()),
            F.max("day").alias("forecast_date"),
            F.max_by("probability", "day").alias("probability"),
        )
    )


def statistics_by_run(panels: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute trailing statistics for each run in which a portfolio has at least one price row."""
    prices = panels.withColumnsRenamed(
        dict(zip(get_slot_columns(TARGET_SLOT), MEASURE_COLUMNS))
    )
    in_window = in_trailing_window(F.col("trade_date"), F.col("run_date"))
    window_prices = _explode_run_dates(prices, run_dates).filter(in_window)
    run_bounds = F.min("since").alias("since"), F.max("until").alias("until")
    active_ranges = panels.groupBy(PORTFOLIO).agg(*run_bounds)
    padded_prices = _explode_run_dates(active_ranges, run_dates).unionByName(
        window_prices, allowMissingColumns=True
    )
    return padded_prices.groupBy(PORTFOLIO, "run_date").agg(*trailing.figures())


def _run_dates_array(run_dates: Sequence[date]) -> Column:
    return F.lit([day.isoformat() for day in run_dates]).cast("array<date>")


def _explode_runs(vintages: DataFrame) -> DataFrame:
    return vintages.withColumn(
        "run", F.explode(F.sequence("since", F.col("until") - 1))
    )


def _explode_run_dates(vintages: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    return _explode_runs(vintages).withColumn(
        "run_date", _run_dates_array(run_dates)[F.col("run")]
    )
