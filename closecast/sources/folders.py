"""Folder utilities for any file system Spark can write to, including shared scratch space."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_BUCKET_MARKER_PREFIX = "_buckets."
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._path):
            return []
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        if not paths:
            return []
        # Fetching one "{path,path}" string from the JVM is much faster than thousands of Py4J calls.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:])

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, raising ``FileExistsError`` if it already exists."""
        if not self._files.createNewFile(self._new_path(self._path, name)):
            raise FileExistsError(f"{self.path}/{name}")

    def discard(self) -> None:
        """Recursively delete this folder or marker. Use only on paths created by the current run."""
        self._files.delete(self._path, True)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder shared by all executors and deleted when the application exits."""
    folder = _create_folder(spark)
    folder._files.deleteOnExit(folder._path)
    return folder


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder shared by all executors and deleted when the block exits."""
    folder = _create_folder(spark)
    try:
        yield folder
    finally:
        folder.discard()


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes in the block, since those files are never reused."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def write_parquet(df: DataFrame, path: str, **options: str) -> None:
    """Write a DataFrame as Parquet to a new path."""
    with shuffle_cleanup(df.sparkSession):
        _create_writer(df).options(**options).save(path)


def get_compression_options(df: DataFrame) -> dict[str, str]:
    """Return options for persistent tables. Prices compress better with zstd than a dictionary."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return {"compression": "zstd"} | {
        f"parquet.enable.dictionary#{name}": "false" for name in double_cols
    }


def write_bucketed(df: DataFrame, folder: Folder, key: str) -> None:
    """Write to a new folder, bucketed by ``key`` so that joins on it avoid a shuffle."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use zstd: these are the largest tables, and Snappy does not compress their double columns.
    writer = _create_writer(df).option("compression", "zstd").bucketBy(num_buckets, key)
    with _temporary_table_name(df.sparkSession) as name, shuffle_cleanup(
        df.sparkSession
    ):
        writer.saveAsTable(name, path=folder.absolute_path())
    folder.create_marker(f"{_BUCKET_MARKER_PREFIX}{num_buckets}")


def read_bucketed(folder: Folder, schema: str, key: str) -> DataFrame:
    """Read a Parquet folder, preserving its bucketing if written by :func:`write_bucketed`."""
    spark = folder.spark
    markers = [n for n in folder.names() if n.startswith(_BUCKET_MARKER_PREFIX)]
    if not markers:
        return spark.read.schema(schema).parquet(folder.path)
    bucket_spec = f"CLUSTERED BY ({key}) INTO {int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX))} BUCKETS"
    location = folder.absolute_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
    """
    name = f"closecast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer with no dictionary encoding for feature values, which never repeat."""
    array_cols = [name for name, dtype in df.dtypes if dtype == "array<double>"]
    options = {
        f"parquet.enable.dictionary#{name}.list.element": False for name in array_cols
    }
    return df.write.format("parquet").options(**options)


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{(folder or create_scratch_folder(spark)).path}/{uuid.uuid4().hex}"
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _create_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, f"{_shared_root(spark)}/closecast-{uuid.uuid4().hex}")
    folder._files.mkdirs(folder._path)
    return folder


def _shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a folder in its warehouse."""
    sc = spark.sparkContext
    if root := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"{warehouse}/scratch"
