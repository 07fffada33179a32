"""Tests for the shuffle and memory costs of portfolio validation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from closecast.operators import matrices, panel
from closecast.plans.market import Market
from tests.traffic import capture_shuffle_metrics


def test_bars_for_unreferenced_symbols_are_not_shuffled(spark, odd_market, monkeypatch):
    bars = Market(spark, odd_market.folder).daily_bars
    bars_with_unused = bars.union(
        bars.withColumn("symbol", F.concat("symbol", F.lit(".UNUSED")))
    )

    def profile_panel(daily_bars):
        with capture_shuffle_metrics(spark) as shuffles:
            rows = Market(
                spark, odd_market.folder, daily_bars=daily_bars
            ).panel.collect()
        return set(rows), sum(shuffle.rows for shuffle in shuffles)

    rows, shuffle_records = profile_panel(bars)
    assert rows and profile_panel(bars_with_unused) == (rows, shuffle_records)
    monkeypatch.setattr(panel, "MAX_BROADCAST_SYMBOLS", 0)
    unfiltered_rows, unfiltered_shuffle_records = profile_panel(bars_with_unused)
    assert unfiltered_rows == rows and unfiltered_shuffle_records > shuffle_records


def test_presorted_rows_are_not_copied():
    table = pa.table({"ordinal": [1, 2, 2, 3]})
    assert matrices._ensure_sorted(table, "ordinal") is table
    assert matrices._ensure_sorted(table[::-1], "ordinal") == table
