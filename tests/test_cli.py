"""Tests for the command-line interface."""

from datetime import date

import pytest

from closecast import cli
from tests import made_up


def test_job_applies_options_and_writes_result(spark, odd_market, tmp_path):
    result_dir = str(tmp_path / "result")
    options = ["--input-dir", odd_market.folder, "--as-of", "2024-02-28", "--days", "1"]
    cli.main(["trailing_statistics", *options, "--result-dir", result_dir])
    assert spark.read.parquet(result_dir).filter("portfolio_id = 1").first().n_rows == 2


def test_rejects_malformed_option():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["final_model", "--input-dir", "in", "--setting", "l3,1,free"]
        )


@pytest.fixture(scope="module")
def empty_market(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_accepts_empty_tables(spark, empty_market, name):
    assert cli.discover_jobs()[name](spark, empty_market).collect() == []
