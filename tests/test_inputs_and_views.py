"""Tests for alternative I/O: CSV inputs, DataFrame inputs, and tables with named columns."""

import csv
from datetime import date

import pytest
from pytest import approx
from closecast.operators.scaling import fit_scalers
from closecast.plans.market import Market
from closecast.sources.inputs import SCHEMAS, Inputs
from tests import made_up
from tests.compare import index_rows_by_key


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="daily_bars"):
        Inputs(spark, str(tmp_path)).stream("daily_bars", 1)


@pytest.fixture
def by_hand(spark) -> Market:
    """Build a market with no stock bar on January 11 and no index bars on January 5."""
    closes = {2: 10.0, 3: 12.0, 4: 12.0, 5: 99.0, 8: 11.0, 9: 15.0, 10: 14.0}
    quotes = [("AAA.MX", day, close) for day, close in closes.items()]
    quotes += [
        (index, day, 0.0)
        for index in made_up.INDICES
        for day in (2, 3, 4, 8, 9, 10, 11)
    ]
    tables = {
        "daily_bars": [
            made_up.make_bar(n, s, date(2024, 1, d), c)
            for n, (s, d, c) in enumerate(quotes)
        ],
        "portfolios": [made_up.make_portfolio(1, "AAA.MX")],
    }
    input_dfs = {
        name: spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in tables.items()
    }
    return Market(spark, **input_dfs)


def test_lags_skip_dates_dropped_by_alignment(by_hand):
    rows = by_hand.lagged.orderBy("trade_date").collect()
    assert [row.lags[24] for row in rows] == [None, 10, 12, 12, 11, 15]
    assert [row.target for row in rows] == [0, 1, 0, 0, 1, 0]
    scalers = index_rows_by_key(fit_scalers(by_hand.lagged), "lag_no")
    assert tuple(scalers[24])[2:] == approx((5, 12, 1.673320))
    assert tuple(scalers[14])[2:] == (3, 0, 1)
