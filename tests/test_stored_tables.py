"""Tests for the persisted output of table jobs, including after a failure or a rerun."""

import csv
import gzip
import time
from datetime import date
from pathlib import Path

import pytest
from closecast.sources import folders, tables
from closecast.sources.outputs import Outputs


@pytest.mark.parametrize("bucketed", [False, True])
def test_table_write_cleans_up_shuffle_files(spark, tmp_path, bucketed):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/shuffle_*data")
        }

    table = tables.Table("numbers", "id bigint", ("id",), bucketed=bucketed)
    existing_files = list_shuffle_files()
    stored_df = Outputs(spark, str(tmp_path)).replace(
        table, spark.range(1000).repartition("id")
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert stored_df.count() == 1000
