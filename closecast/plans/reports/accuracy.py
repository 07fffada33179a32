"""Accuracy reports for the saved models."""

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import evaluation
from closecast.plans.market import Market
from closecast.settings import PORTFOLIO


def evaluation_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise dates and labels in each saved model's train, test and test-to-date segments."""
    market = Market(spark, input_dir)
    return evaluation.segment_extents(market.model_dates, market.saved_models)


def accuracy_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each model's published accuracy on its train, test and test-to-date segments."""
    scores = Market(spark, input_dir).scores
    return scores.groupBy(PORTFOLIO).agg(*evaluation.published_accuracies())


def monthly_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's monthly accuracy after its training period."""
    return evaluation.accuracy_by_month(Market(spark, input_dir).scores)


def segment_confusion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each segment's confusion matrix and compare its accuracy with a constant baseline."""
    return evaluation.confusion(Market(spark, input_dir).scores)


def probability_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed rate of rises across all portfolios."""
    return evaluation.calibration(Market(spark, input_dir).scores)
