"""Tests for models fitted on the saved features, using an independent solver as the reference."""

import numpy as np
import pandas as pd
from pytest import approx

from closecast.plans.training import fits
from tests import made_up


def test_pooled_model_is_empty_without_positive_labels(spark, tmp_path):
    inputs = made_up.odd_market() | {"portfolios": [made_up.make_portfolio(1, "FLAT")]}
    assert fits.pooled_direction_model(
        spark, made_up.write_tables(tmp_path, inputs)
    ).isEmpty()
