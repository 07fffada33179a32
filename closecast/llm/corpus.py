"""Shared helpers for corpus operators: document keys, text expressions and materialization."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.llm.batches import SLICE_BYTES
from closecast.operators.partitioning import task_count
from closecast.sources.folders import Folder, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The document key is never null and distinguishes rows with the same ID but different text.
DOC_KEY = ["doc_rank", "text_key"]
DOC_KEY_FIELDS = "doc_rank long, text_key long"
NULL_ID_RANK = 2**63 - 1

# Narrow numeric tables are broadcast up to this row count. Larger ones are shuffled.
MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class BroadcastModel:
    """Broadcast a fixed-size model with its code, so executors do not need the code installed."""

    def __init__(self, spark: SparkSession, model: object):
        self.pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self):
        return cloudpickle.loads(self.pickled.value)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns. Documents are ranked by ID, with nulls last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK)).alias("doc_rank"),
        F.xxhash64(text_or_empty(), F.col("doc_id").isNull()).alias("text_key"),
    ]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased as ``body``."""
    return text_or_empty().cast("binary").alias("body")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is many times faster."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    translated = F.translate(text, UPPER_CASE, UPPER_CASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def in_first_fold(num_folds: int) -> Column:
    """Check whether a document hashes to the first fold. A null ID belongs to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def quoted_column(col_name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + col_name.replace("`", "``") + "`")


def other_columns_hash(docs_df: DataFrame) -> Column:
    """Hash the non-text columns as a tiebreaker for equal texts, independent of partitioning."""
    other_cols = [
        quoted_column(name).cast("string") for name in docs_df.columns if name != "text"
    ]
    return F.xxhash64(F.lit(0), *other_cols)


def filter_by_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row, with all its columns, per document whose ``DOC_KEY`` is in ``keys_df``."""
    keyed_df = docs_df.select(
        *key_columns(),
        other_columns_hash(docs_df).alias("tie"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("tie"))
    deduped_df = keyed_df.withColumn("place", row_number).filter(F.col("place") == 1)
    return deduped_df.join(keys_df.select(*DOC_KEY), DOC_KEY, "left_semi").select(
        "row.*"
    )


def store(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize an intermediate result in the shared folder and free its obsolete shuffle files."""
    return materialize(df, folder)


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to ``SLICE_BYTES`` for jobs run in this context.

    By default a batch of texts takes tens of megabytes. Both the JVM and Python hold several
    off-heap copies of it, and retain that memory for later tasks.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def in_stored_order(df: DataFrame) -> DataFrame:
    """Restore the write order of rows read from Parquet, since Spark reads large files first.
    DataFrames from other sources are returned unchanged.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
        return df.orderBy(file_metadata["file_path"], file_metadata["row_index"])
    except AnalysisException:
        return df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it is small enough, to avoid a shuffle join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def total_bytes(df: DataFrame, col_name: str = "body") -> int:
    return df.agg(F.sum(F.octet_length(col_name))).first()[0] or 0


def hash_bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the number of hash buckets of about ``bucket_size`` needed, at least one per task."""
    return max(task_count(df.sparkSession), -(-total_size // bucket_size))
