"""Reports on the price table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.operators import trailing
from closecast.operators.bars import BAR_KEY, current_bars, dated_bars, latest_versions
from closecast.operators.panel import get_panel_dates
from closecast.operators.partitioning import salted_join
from closecast.operators.portfolios import get_accepted_portfolios, explode_slots
from closecast.plans.market import Market
from closecast.settings import (
    DEFAULT_AS_OF,
    HISTORY_START,
    MEASURE_COLUMNS,
    PORTFOLIO,
    TRAILING_DAYS,
)
from closecast.sources.folders import materialize


def latest_price_row(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each target's measures on its portfolio's latest aligned date, even if null."""
    market = Market(spark, input_dir)
    dates = get_panel_dates(market.bars, market.portfolios)
    targets = market.portfolios.select(
        PORTFOLIO, F.col("target_symbol").alias("symbol")
    )
    latest_dates = dates.groupBy(PORTFOLIO).agg(F.max("trade_date").alias("trade_date"))
    lookup_keys = materialize(latest_dates.join(targets, PORTFOLIO))
    versions = dated_bars(market.daily_bars, HISTORY_START).join(
        lookup_keys, BAR_KEY, "left_semi"
    )
    latest_prices = salted_join(
        lookup_keys, latest_versions(versions), BAR_KEY, PORTFOLIO
    )
    return latest_prices.select(PORTFOLIO, "trade_date", *MEASURE_COLUMNS)


def trailing_prices(
    spark: SparkSession,
    input_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Return the price rows in the trailing window, scanning only the bars in that window."""
    market = Market(spark, input_dir)
    start = max(HISTORY_START, as_of - timedelta(days))
    market.bars = current_bars(market.daily_bars, start, as_of + timedelta(1))
    return market.prices


def trailing_statistics(
    spark: SparkSession,
    input_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Compute the trailing mean and population standard deviation of each target's measures.

    Measures are read only for the ``days`` up to ``as_of``. A portfolio whose prices all fall
    outside that window gets ``n_rows`` 0. To detect this, full-history dates are checked only for
    portfolios with no rows in the window.
    """
    market = Market(spark, input_dir)
    window_prices = trailing_prices(spark, input_dir, as_of, days)
    active_stats = materialize(
        window_prices.groupBy(PORTFOLIO).agg(*trailing.figures())
    )
    inactive_portfolios = get_accepted_portfolios(market.portfolios).join(
        active_stats, PORTFOLIO, "left_anti"
    )
    bars = market.bars.join(
        explode_slots(inactive_portfolios).select("symbol").distinct(),
        "symbol",
        "left_semi",
    )
    empty_stats = (
        get_panel_dates(bars, inactive_portfolios)
        .groupBy(PORTFOLIO)
        .agg(F.lit(0).alias("n_rows"))
    )
    return active_stats.unionByName(empty_stats, allowMissingColumns=True)


def summary_report(
    spark: SparkSession,
    input_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Format the trailing statistics as a row of means and a row of standard deviations."""
    return trailing.as_summary_rows(trailing_statistics(spark, input_dir, as_of, days))


def trailing_statistics_backfill(
    spark: SparkSession, input_dir: str, days: int = TRAILING_DAYS
) -> DataFrame:
    """Backfill the trailing statistics as of every aligned date."""
    return trailing.as_of_every_date(Market(spark, input_dir).prices, days)
