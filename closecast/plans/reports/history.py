"""Backtests and point-in-time reports."""

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import evaluation, vintages
from closecast.operators.scoring import score
from closecast.plans.market import Market
from closecast.settings import PORTFOLIO
from closecast.sources.folders import materialize


def backtest_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest holding each stock only when its model predicts a rise against buy-and-hold.

    Returns both strategies' equity and running maximum drawdown for each date since the model's
    training date. Dates without two positive closes leave both unchanged. Transaction costs,
    interest and short selling are not modelled.
    """
    market = Market(spark, input_dir)
    return evaluation.backtest(market.scores, market.prices)


def point_in_time_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each portfolio's unrounded report as of every download date.

    Bars fetched after a report's date never affect its row. Accuracies and the forecast are null
    before the model's training date.
    """
    market = Market(spark, input_dir)
    # Safe to collect: there is at most one row per calendar day.
    date_rows = market.daily_bars.select(vintages.run_date()).distinct().collect()
    run_dates = sorted(row.run_date for row in date_rows)
    panels = materialize(
        vintages.build_panel_vintages(market.daily_bars, market.portfolios, run_dates)
    )
    market.lagged = vintages.build_lagged_vintages(panels, len(run_dates))
    scores = score(market.scaled, market.lists, market.saved_models)
    forecasts = vintages.forecasts_by_run(scores, run_dates)
    return vintages.statistics_by_run(panels, run_dates).join(
        forecasts, [PORTFOLIO, "run_date"], "left"
    )
