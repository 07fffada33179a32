"""Tests that sketch-based approximations stay within their error bounds."""

import numpy as np
from closecast.plans.bars.audits import approx_bar_coverage
from tests.compare import index_rows_by_key


def test_approx_coverage_is_within_five_percent(spark, market):
    exact_rows = market.rows("exact_bar_coverage")
    approx_rows = index_rows_by_key(
        approx_bar_coverage(spark, market.folder), "time_zone", "month_start"
    )
    assert len(approx_rows) == len(exact_rows)
    for expected in exact_rows:
        actual = approx_rows[expected["time_zone"], expected["month_start"]]
        assert actual.raw_rows == expected["raw_rows"]
        for metric in ("symbols", "bars"):
            assert abs(actual[f"approx_{metric}"] - expected[metric]) <= max(
                2, 0.05 * expected[metric]
            )
