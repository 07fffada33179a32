"""Tests for the peak disk usage of a job's tables."""

from closecast.sources import tables
from closecast.sources.folders import Folder
from closecast.sources.outputs import Outputs, Table


def test_explicit_output_dir_retains_released_table(spark, tmp_path):
    table = Table("numbers", "id bigint", ("id",))
    outputs = Outputs(spark, str(tmp_path))
    outputs.replace(table, spark.range(3))
    outputs.release(table)
    assert Outputs(spark, str(tmp_path)).read(table).count() == 3
