"""Deduplicate overlapping downloads into one current bar per symbol and trade date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.dates import local_date, utc_midnight
from closecast.functions.numeric import finite_or_null
from closecast.operators.partitioning import (
    filter_from_min_date,
    filter_by_key_and_date,
)
from closecast.settings import MEASURE_COLUMNS

BAR_KEY = ["symbol", "trade_date"]

# Sort key for the versions of a bar. The highest version is the current one.
VERSION_ORDER = ("fetched_at", "bar_id")

# Larger than the UTC offset of any time zone.
TIMEZONE_MARGIN = timedelta(days=1)


def trade_date() -> Column:
    """Return a downloaded bar's date in its exchange's time zone."""
    return local_date(F.col("bar_ts"), F.col("time_zone"))


def version_struct() -> Column:
    """Pack a dated bar into a struct that sorts from the oldest version to the latest."""
    return F.struct(*VERSION_ORDER, *MEASURE_COLUMNS)


def dated_bars(
    downloads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return all bar versions with a trade date from ``start`` (inclusive) to ``end`` (exclusive).

    NaN and infinite measures become null. Each bound is checked against the raw timestamp first,
    which allows Parquet predicate pushdown and limits the time zone check to rows near the bound.
    """
    timestamp = F.col("bar_ts")
    predicate = timestamp.isNotNull()
    if start is not None:
        predicate &= _on_or_after(timestamp, start)
    if end is not None:
        predicate &= ~_on_or_after(timestamp, end) & (
            timestamp < utc_midnight(end) + TIMEZONE_MARGIN
        )
    measures = [finite_or_null(F.col(name)).alias(name) for name in MEASURE_COLUMNS]
    return downloads.filter(predicate).select(
        "symbol",
        trade_date().alias("trade_date"),
        "time_zone",
        *VERSION_ORDER,
        *measures
    )


def _on_or_after(timestamp: Column, day: date) -> Column:
    midnight = utc_midnight(day)
    possibly_after = timestamp > midnight - TIMEZONE_MARGIN
    definitely_after = timestamp >= midnight + TIMEZONE_MARGIN
    return possibly_after & (definitely_after | (trade_date() >= day))


def undated_bars(downloads: DataFrame) -> DataFrame:
    """Return the distinct rows that have no timestamp, tagged with a quarantine reason."""
    undated = downloads.filter(F.col("bar_ts").isNull()).distinct()
    return undated.withColumn("reason", F.lit("no_timestamp"))


def current_bars(
    downloads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the latest version of each bar. Nulls are never filled from older versions.

    Versions are partially aggregated before the shuffle, so a frequently downloaded symbol costs
    no more to shuffle than any other.
    """
    return latest_versions(dated_bars(downloads, start, end))


def latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(BAR_KEY)
        .agg(F.max(version_struct()).alias("bar"))
        .select(*BAR_KEY, "bar.*")
    )


def current_bars_with_versions(downloads: DataFrame) -> DataFrame:
    """Return the current bars, each with its count of distinct ``versions``."""
    grouped = dated_bars(downloads).drop("time_zone").distinct().groupBy(BAR_KEY)
    latest = grouped.agg(
        F.max(version_struct()).alias("bar"), F.count("*").alias("versions")
    )
    return latest.select(*BAR_KEY, "bar.*", "versions")


def get_bars_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming current bars to upsert into the stored bars, each with its ``action``.

    The action is ``inserted`` for a new key, ``updated`` if a measure differs, and ``unchanged``
    for a later download of the same measures. Stale and duplicate versions are dropped.
    """
    version = F.struct(*VERSION_ORDER)
    measures = F.struct(*MEASURE_COLUMNS)
    # Stored bars that were selected by a join on symbol are filtered without another shuffle.
    candidates = filter_by_key_and_date(
        filter_from_min_date(stored, incoming), incoming, "symbol"
    )
    existing = candidates.select(
        *BAR_KEY, version.alias("stored_order"), measures.alias("stored_measures")
    )
    is_new = F.col("stored_order").isNull()
    action = (
        F.when(is_new, "inserted")
        .when(measures == F.col("stored_measures"), "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(existing, BAR_KEY, "left")
        .filter(is_new | (version > F.col("stored_order")))
        .select(*BAR_KEY, *VERSION_ORDER, *MEASURE_COLUMNS, action.alias("action"))
    )
