"""Data quality reports for the quote feed."""

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import bar_audits
from closecast.sources.inputs import Inputs


def bar_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile downloaded row counts and count suspect current bars for each symbol."""
    return bar_audits.quality_by_symbol(Inputs(spark, input_dir).daily_bars)


def restated_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the bars that were restated between downloads and how much the close changed."""
    return bar_audits.find_restatements(Inputs(spark, input_dir).daily_bars)


def approx_bar_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many symbols and bars the downloads cover in each market and month."""
    return bar_audits.estimate_coverage(Inputs(spark, input_dir).daily_bars)
