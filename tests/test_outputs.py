"""Tests for output folders: commits, upserts and scratch space."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from closecast.sources import folders
from closecast.sources import outputs as outputs_module
from closecast.sources.outputs import Outputs, Table
from tests.stops import InjectedFailure

LEFT, RIGHT = (Table(name, "k bigint, v string", ("k",)) for name in ("left", "right"))


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path))


def make_df(outputs: Outputs, *rows):
    return outputs.spark.createDataFrame(list(rows), LEFT.schema).coalesce(1)


def read_committed_rows(outputs: Outputs, table: Table = LEFT) -> list[tuple]:
    """Return the sorted, committed rows that another process would see."""
    return sorted(
        map(tuple, Outputs(outputs.spark, outputs.folder.path).read(table).collect())
    )


def test_replace_overwrites_all_existing_rows(outputs):
    assert read_committed_rows(outputs) == []
    previous_df = outputs.replace(LEFT, make_df(outputs, (1, "a"), (2, "b")))
    outputs.replace(LEFT, make_df(outputs, (3, "c")))
    assert read_committed_rows(outputs) == [(3, "c")]
    assert previous_df.count() == 2


@pytest.mark.parametrize(("share", "folders_left"), [(0.25, 2), (100, 3)])
def test_upsert_replaces_or_deletes_all_rows_per_key(
    outputs, monkeypatch, share, folders_left
):
    monkeypatch.setattr(outputs_module, "MAX_PENDING_SHARE", share)
    monkeypatch.setattr(outputs_module, "MAX_PENDING_UPSERTS", 2)
    steps = [
        ([(1, "a"), (1, "b"), (2, "c"), (9, None)], [(1, "a"), (1, "b"), (2, "c")]),
        ([(1, "d"), (2, None)], [(1, "d")]),
        ([(2, "e"), (1, None), (1, "f")], [(1, "f"), (2, "e")]),
        ([(1, None), (3, "g")], [(2, "e"), (3, "g")]),
        ([(3, "h")], [(2, "e"), (3, "h")]),
    ]
    for rows, expected in steps:
        outputs.upsert(LEFT, make_df(outputs, *rows), remove=F.col("v").isNull())
        assert read_committed_rows(outputs) == expected
    assert len(outputs.current_paths(LEFT.name)) == folders_left


def test_aborted_commit_leaves_tables_unchanged(outputs):
    outputs.replace(LEFT, make_df(outputs, (1, "old")))
    with pytest.raises(InjectedFailure), outputs.commit():
        assert outputs.replace(LEFT, make_df(outputs, (1, "new"))).first().v == "new"
        outputs.replace(RIGHT, make_df(outputs, (1, "new")))
        assert read_committed_rows(outputs) == [(1, "old")]
        raise InjectedFailure
    outputs.upsert(LEFT, make_df(outputs, (2, "later")))
    assert (read_committed_rows(outputs), read_committed_rows(outputs, RIGHT)) == (
        [(1, "old"), (2, "later")],
        [],
    )


def test_long_run_expires_only_its_own_superseded_versions(
    outputs, monkeypatch, tmp_path
):
    monkeypatch.setattr(outputs_module, "MAX_PENDING_UPSERTS", 2)
    monkeypatch.setattr(outputs_module, "READER_ALLOWANCE", 2)
    Outputs(outputs.spark, str(tmp_path)).replace(
        LEFT, make_df(outputs, (0, "earlier run"))
    )
    outputs.replace(RIGHT, make_df(outputs, (0, "written once")))
    (tmp_path / "left" / "notes.txt").touch()
    for batch in range(14):
        snapshot_df = outputs.read(LEFT)
        outputs.upsert(LEFT, make_df(outputs, (batch % 3, str(batch))))
        assert snapshot_df.count() == min(max(batch, 1), 3)
        assert len(list(tmp_path.glob("left/0*"))) <= 6
        assert len(list(tmp_path.glob("_commits/0*"))) <= 14

    assert read_committed_rows(outputs) == [(0, "12"), (1, "13"), (2, "11")]
    assert read_committed_rows(outputs, RIGHT) == [(0, "written once")]
    assert (tmp_path / "left" / "notes.txt").exists()
    assert outputs.superseded_paths(LEFT.name)[0] == f"{tmp_path}/left/00000001-all"


def test_bucketed_table_needs_no_persistent_catalog_entry(spark, tmp_path):
    outputs = Outputs(spark, f"{tmp_path}/it's 100% ñ")
    table = replace(LEFT, bucketed=True)
    outputs.replace(table, make_df(outputs, (1, "a"), (2, "b")))
    outputs.upsert(table, make_df(outputs, (2, "c")))
    assert (
        read_committed_rows(outputs, table)
        == read_committed_rows(outputs)
        == [(1, "a"), (2, "c")]
    )
    assert not spark.catalog.listTables(pattern="closecast*")


def test_claim_rejects_folder_owned_by_another_job(outputs):
    outputs.claim("prices")
    outputs.claim("prices")
    with pytest.raises(ValueError, match="another job"):
        outputs.claim("forecasts")


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = folders.Folder(spark, f"file://{tmp_path}/a, ñ")
    assert folder.names() == []
    for name in ("z", "b,c"):
        folder.create_marker(name)
    assert folder.names() == ["b,c", "z"]


def test_staging_uses_shared_root_and_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "unrelated").touch()
    with mock.patch.object(folders, "_shared_root", return_value=str(tmp_path)):
        with pytest.raises(InjectedFailure), folders.staging_folder(spark) as staging:
            assert Path(staging.path).parent == tmp_path
            assert folders.materialize(spark.range(3), staging).count() == 3
            raise InjectedFailure
    assert [path.name for path in tmp_path.iterdir()] == ["unrelated"]


def test_cluster_requires_configured_shared_storage():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert folders._shared_root(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}.get
    assert folders._shared_root(mock_spark) == "hdfs:///warehouse/scratch"
    mock_spark.conf.get = {"spark.sql.warehouse.dir": "file:/home/warehouse"}.get
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders._shared_root(mock_spark)
