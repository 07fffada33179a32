"""Data quality reports for the quote feed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.arrays import has_no_missing_values
from closecast.functions.dates import month_start
from closecast.functions.numeric import finite_or_null
from closecast.operators.bars import BAR_KEY, VERSION_ORDER, dated_bars, trade_date
from closecast.operators.partitioning import task_count
from closecast.settings import MEASURE_COLUMNS

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate maximum number of rows per aggregation task. Each bar's versions are salted across
# buckets so that a frequently downloaded bar does not cause partition skew.
ROWS_PER_TASK = 1_000_000
SHARES_PER_BAR = 256


def quality_by_symbol(downloads: DataFrame) -> DataFrame:
    """Count each symbol's downloaded rows as duplicate, undated, superseded or current.

    A current bar is incomplete if a measure is missing. It is implausible if it is complete but has
    a non-positive price, a negative volume, or an open or close outside its low-high range.
    """
    open_, high, low, close, volume = (F.col(name) for name in MEASURE_COLUMNS)
    is_complete = has_no_missing_values(
        F.array(*map(finite_or_null, (open_, high, low, close, volume)))
    )
    is_plausible = (
        (low > 0) & (volume >= 0) & open_.between(low, high) & close.between(low, high)
    )
    salted = downloads.select(
        "symbol",
        trade_date().alias("trade_date"),
        F.pmod(F.xxhash64("bar_id"), F.lit(SHARES_PER_BAR)).alias("share"),
        *VERSION_ORDER,
        (~is_complete).alias("incomplete"),
        (is_complete & ~is_plausible).alias("implausible"),
    )
    # The grouping key is nearly unique, so task memory grows with the number of rows.
    n_partitions = max(
        task_count(downloads.sparkSession), math.ceil(downloads.count() / ROWS_PER_TASK)
    )
    partial_stats = (
        salted.repartition(n_partitions, *BAR_KEY, "share")
        .groupBy(salted.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*BAR_KEY, "share")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("versions"),
            F.max(F.struct(*VERSION_ORDER, "incomplete", "implausible")).alias(
                "current"
            ),
        )
    )
    totals = [F.sum(name).alias(name) for name in ("raw_rows", "versions")]
    by_bar = partial_stats.repartition(n_partitions, *BAR_KEY).groupBy(BAR_KEY)
    bar_stats = by_bar.agg(*totals, F.max("current").alias("current"))
    has_date = F.col("trade_date").isNotNull()
    n_versions = F.col("versions")
    return bar_stats.groupBy("symbol").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum(F.col("raw_rows") - n_versions).alias("repeated_rows"),
        F.sum(F.when(has_date, 0).otherwise(n_versions)).alias("undated_bars"),
        F.sum(F.when(has_date, n_versions - 1).otherwise(0)).alias("superseded_bars"),
        F.count("trade_date").alias("current_bars"),
        F.count_if(has_date & F.col("current.incomplete")).alias("incomplete_bars"),
        F.count_if(has_date & F.col("current.implausible")).alias("implausible_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def find_restatements(downloads: DataFrame) -> DataFrame:
    """Find bars whose measures differ across versions, with the ratio of current to first close."""
    versioned_close = F.struct(*VERSION_ORDER, "close_price")
    variants = (
        dated_bars(downloads)
        .drop("time_zone")
        .distinct()
        .groupBy(*BAR_KEY, *MEASURE_COLUMNS)
        .agg(
            F.count("*").alias("versions"),
            F.min(versioned_close).alias("first"),
            F.max(versioned_close).alias("last"),
        )
    )
    return (
        variants.groupBy(BAR_KEY)
        .agg(
            F.sum("versions").alias("versions"),
            F.count("*").alias("variants"),
            F.min("first").close_price.alias("first_close"),
            F.max("last").close_price.alias("current_close"),
        )
        .filter(F.col("variants") > 1)
        .withColumn("close_ratio", F.try_divide("current_close", "first_close"))
    )


def estimate_coverage(downloads: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per market and month using HLL sketches."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return (
        dated_bars(downloads)
        .groupBy("time_zone", month_start())
        .agg(
            F.count("*").alias("raw_rows"),
            estimate_distinct("symbol").alias("approx_symbols"),
            estimate_distinct(*BAR_KEY).alias("approx_bars"),
        )
    )
