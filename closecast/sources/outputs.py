"""Tables in a job's output folder, with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails midway. Instead, each write goes to a
new versioned subfolder of its table and becomes visible only once its commit marker exists::

    <output>/price_table/00000001-all/        full snapshot
    <output>/price_table/00000002-changes/    delta with replacement rows for the changed keys
    <output>/price_table/00000018-merged/     all deltas since the snapshot, compacted
    <output>/_commits/00000018.done

An interrupted job leaves uncommitted folders, which readers ignore. An output folder supports one
writer at a time. The writer deletes its own superseded versions and markers, so they do not
accumulate across a stream's micro-batches. It never deletes another run's files:
:meth:`Outputs.superseded_paths` lists those for the folder's owner to clean up.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.sources import folders
from closecast.sources.folders import Folder, create_scratch_folder, write_parquet

# Compact deltas once this many accumulate, to keep reads cheap. Rewrite the snapshot only when the
# deltas exceed this fraction of its size, so upsert cost scales with the amount of changed data.
MAX_PENDING_UPSERTS = 16
MAX_PENDING_SHARE = 0.25

# Retain a superseded version for this many more commits, since readers may still be using it.
READER_ALLOWANCE = 8

_WHOLE = "all"
_MERGED = "merged"
_CHANGES = "changes"
_VERSION_PATTERN = re.compile(f"[0-9]{{8}}-({_WHOLE}|{_MERGED}|{_CHANGES})")


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. An upsert replaces all rows with a matching ``key``.

    Files are range-partitioned by the expressions in ``order`` to enable data skipping. A
    ``bucketed`` table is bucketed by its first key column instead, so joins on that column do not
    shuffle it.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    bucketed: bool = False


class Outputs:
    """Versioned table store under one folder. Defaults to shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            create_scratch_folder(spark) if folder is None else Folder(spark, folder)
        )
        self._is_scratch = folder is None
        self._commits = self.folder / "_commits"
        self._open_commit: str | None = None
        # Track this run's writes: the paths per commit, and the commit that superseded each path.
        self._written: dict[str, list[str]] = {}
        self._superseded_by: dict[str, int] = {}

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit the block's writes atomically on exit. This instance sees them immediately."""
        if self._open_commit:
            yield
            return
        existing_ids = [int(name.partition(".")[0]) for name in self._commits.names()]
        commit_id = f"{max(existing_ids, default=0) + 1:08d}"
        self._commits.create_marker(f"{commit_id}.started")
        self._open_commit, self._written[commit_id] = commit_id, []
        try:
            yield
            self._commits.create_marker(f"{commit_id}.done")
        finally:
            self._open_commit = None
        self._expire(commit_id)

    def claim(self, job_name: str) -> None:
        """Reserve the folder for an incremental job that builds on its own previous runs.

        Bars merged into the folder by another job would never propagate to this job's tables.
        """
        marker = f"_job.{job_name}"
        if self.folder.contains(marker):
            return
        if self.folder.names():
            raise ValueError(
                f"{self.folder.path} holds the output of another job than {job_name}."
            )
        self.folder.create_marker(marker)

    def has(self, table: Table) -> bool:
        return bool(self.current_paths(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the current table version, isolated from later writes. Empty if never written."""
        paths = self.current_paths(table.name)
        if not paths:
            return self.spark.createDataFrame([], table.schema).filter(F.lit(False))
        if table.bucketed:
            df = folders.read_bucketed(
                Folder(self.spark, paths[0]), table.schema, table.key[0]
            )
        else:
            df = self.spark.read.schema(table.schema).parquet(paths[0])
        return (
            _apply_changes(table, df, self._read_changes(table, paths[1:]))
            if paths[1:]
            else df
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        df = df.select(_cast_columns(table))
        if table.order:
            df = df.orderBy(*map(F.expr, table.order))
        with self.commit():
            path = self.new_path(table.name)
            if table.bucketed:
                folders.write_bucketed(df, Folder(self.spark, path), table.key[0])
            else:
                write_parquet(df, path, **folders.get_compression_options(df))
        return self.read(table)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        remove: Column | None = None,
        initial: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows for each key in ``df``, leaving other keys unchanged.

        Rows matching ``remove`` are tombstones that only delete their key. If the table does not
        exist yet, it is initialized from ``initial``, or starts empty.
        """
        paths = self.current_paths(table.name)
        with self.commit():
            changes_df = df.select(
                *_cast_columns(table),
                (F.lit(False) if remove is None else remove).alias("_removed"),
                F.lit(int(self._open_commit)).cast("long").alias("_commit"),
            )
            if len(paths) > MAX_PENDING_UPSERTS:
                self._merge(table, paths, changes_df)
            elif paths:
                if table.order:
                    changes_df = changes_df.sortWithinPartitions(
                        *map(F.expr, table.order)
                    )
                write_parquet(changes_df, self.new_path(table.name, replaces=False))
            elif initial is None:
                self.replace(table, changes_df.filter(~F.col("_removed")))
            else:
                self.replace(table, _apply_changes(table, initial, changes_df))

    def release(self, table: Table) -> None:
        """Delete the files of a scratch table that will be overwritten before its next read.

        No-op for an explicit output folder, whose tables may have readers and must survive failures.
        """
        current_paths = self.current_paths(table.name) if self._is_scratch else []
        for paths in self._written.values():
            for path in set(paths).intersection(current_paths):
                Folder(self.spark, path).discard()
                paths.remove(path)

    def new_path(self, name: str, replaces: bool = True) -> str:
        """Allocate a path in the open commit for a snapshot (``replaces``) or delta of ``name``."""
        return self._path(name, _WHOLE if replaces else _CHANGES)

    def current_paths(self, name: str) -> list[str]:
        """Return the current snapshot and delta paths of ``name``, oldest first."""
        table_dir = self.folder / name
        paths, seen_compacted = [], False
        for version in reversed(table_dir.names()):
            commit_id, _, version_type = version.partition("-")
            if (version_type == _WHOLE or not seen_compacted) and self._counts(
                commit_id
            ):
                paths.insert(0, f"{table_dir.path}/{version}")
                seen_compacted = version_type == _MERGED
                if version_type == _WHOLE:
                    break
        return paths

    def superseded_paths(self, name: str) -> list[str]:
        """Return the non-current version paths of ``name``. Expire them only while no job writes."""
        table_dir = self.folder / name
        current_paths = self.current_paths(name)
        versions = [
            f"{table_dir.path}/{v}"
            for v in table_dir.names()
            if _VERSION_PATTERN.fullmatch(v)
        ]
        return [path for path in versions if path not in current_paths]

    def _expire(self, latest_commit_id: str) -> None:
        written_paths = {path for paths in self._written.values() for path in paths}
        if len(self._written) > 1:
            for name in {
                path.split("/")[-2] for path in self._written[latest_commit_id]
            }:
                for path in written_paths.intersection(self.superseded_paths(name)):
                    self._superseded_by.setdefault(path, int(latest_commit_id))
        cutoff = int(latest_commit_id) - READER_ALLOWANCE
        expired_paths = {
            path for path, commit in self._superseded_by.items() if commit <= cutoff
        }
        for commit_id, paths in list(self._written.items()):
            for path in expired_paths.intersection(paths):
                Folder(self.spark, path).discard()
                paths.remove(path)
                del self._superseded_by[path]
            if not paths and commit_id != latest_commit_id:
                for marker in ("started", "done"):
                    (self._commits / f"{commit_id}.{marker}").discard()
                del self._written[commit_id]

    def _counts(self, commit_id: str) -> bool:
        return commit_id == self._open_commit or self._commits.contains(
            f"{commit_id}.done"
        )

    def _path(self, name: str, version_type: str) -> str:
        if not self._open_commit:
            raise RuntimeError("Files can be written only inside a commit.")
        table_dir = self.folder / name
        version = f"{self._open_commit}-{version_type}"
        if table_dir.contains(version):
            raise FileExistsError(f"{table_dir.path}/{version}")
        self._written[self._open_commit].append(f"{table_dir.path}/{version}")
        return f"{table_dir.path}/{version}"

    def _read_changes(self, table: Table, paths: list[str]) -> DataFrame:
        schema = f"{table.schema}, _removed boolean, _commit bigint"
        return self.spark.read.schema(schema).parquet(*paths)

    def _merge(self, table: Table, paths: list[str], changes_df: DataFrame) -> None:
        snapshot_size, *delta_sizes = (
            Folder(self.spark, path).size() for path in paths
        )
        if sum(delta_sizes) > MAX_PENDING_SHARE * snapshot_size:
            self.replace(table, _apply_changes(table, self.read(table), changes_df))
        else:
            pending_df = self._read_changes(table, paths[1:]).union(changes_df)
            write_parquet(
                _get_latest_changes(table, pending_df), self._path(table.name, _MERGED)
            )


def _cast_columns(table: Table) -> list[Column]:
    return [
        F.col(f.name).cast(f.dataType.simpleString())
        for f in StructType.fromDDL(table.schema)
    ]


def _get_latest_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    """Return the change rows from the latest commit for each key."""
    latest_commits_df = changes_df.groupBy(*table.key).agg(
        F.max("_commit").alias("_commit")
    )
    return changes_df.join(latest_commits_df, [*table.key, "_commit"], "left_semi")


def _apply_changes(
    table: Table, base_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    unchanged_df = base_df.join(
        changes_df.select(*table.key).distinct(), list(table.key), "left_anti"
    )
    upserts_df = _get_latest_changes(table, changes_df).filter(~F.col("_removed"))
    return unchanged_df.select(base_df.columns).union(
        upserts_df.select(base_df.columns)
    )
