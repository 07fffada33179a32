"""Partitioning, join and filter helpers for cases where Spark's size estimates are misleading."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.settings import PORTFOLIO

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 500

# Maximum number of hot keys to broadcast, regardless of cluster size.
MAX_HOT_KEYS = 100_000

# Maximum number of literals in an IN filter.
MAX_IN_LIST_VALUES = 500


def task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the configured shuffle partition count, raised if needed to keep every core busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def repartition_by_cores(rows: DataFrame, *keys: str, per_core: int = 1) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions, for CPU-heavy steps on small data.

    Adaptive query execution (AQE) would otherwise coalesce such small partitions into one.
    """
    return rows.repartition(task_count(rows.sparkSession, per_core), *keys)


@contextmanager
def preserve_partitioning(rows: DataFrame) -> Iterator[None]:
    """Persist the DataFrame for the duration of the ``with`` block.

    Unlike files, cached rows keep their partitioning and need no second shuffle. Partitions that
    do not fit in memory spill to the executor's disk, and lost partitions are recomputed.
    """
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def sort_merge_join(
    rows: DataFrame, side: DataFrame, key: str = PORTFOLIO, how: str = "inner"
) -> DataFrame:
    """Join per-portfolio arrays to rows with a sort-merge join, never a broadcast join.

    The arrays are far larger than Spark's file-based size estimates. Panel rows are also already
    partitioned and sorted by the join key, so the join does not shuffle them.
    """
    return rows.join(side.hint("merge"), key, how)


def filter_from_min_date(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep rows on or after the earliest ``lookup`` date. The filter is pushed down to the scan."""
    return rows.filter(F.col("trade_date") >= lookup.agg(F.min("trade_date")).scalar())


def filter_by_key_and_date(
    rows: DataFrame, lookup: DataFrame, key: str = PORTFOLIO
) -> DataFrame:
    """Keep the rows whose key and ``trade_date`` match a row in ``lookup``.

    Each key's dates are collected into one array, bounded by the number of calendar dates. The
    join then uses the key alone, so rows already partitioned by it are not shuffled.
    """
    dates_by_key = lookup.groupBy(key).agg(F.collect_set("trade_date").alias("_dates"))
    date_matches = F.array_contains("_dates", F.col("trade_date"))
    return (
        rows.join(dates_by_key.hint("shuffle_hash"), key)
        .filter(date_matches)
        .drop("_dates")
    )


def filter_by_column_values(
    rows: DataFrame, column: str, lookup: DataFrame
) -> DataFrame:
    """Keep the rows whose value in ``column`` also appears in ``lookup``.

    A short list of values becomes an IN filter, enabling file skipping; a long one is semi-joined.
    """
    distinct_values = lookup.select(column).distinct()
    in_list = [
        value for (value,) in distinct_values.limit(MAX_IN_LIST_VALUES + 1).collect()
    ]
    if len(in_list) > MAX_IN_LIST_VALUES:
        return rows.join(distinct_values, column, "left_semi")
    return rows.filter(F.col(column).isin(in_list))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    salt_by: str,
    how: str = "inner",
    users_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner or left join, for a left side that may be skewed on ``on[0]``.

    A popular index belongs to most portfolios, and a plain join would match its history to all of
    them in one task. Here a hot key's left rows are salted by a hash of ``salt_by`` and its right
    rows are replicated for each salt. ``users_per_salt`` is the target number of left rows per
    salt; the fewer right rows there are to replicate, the lower it can be.

    Only the most frequent keys are salted, up to the number of tasks. Any other key has at most
    an average task's share of the left rows and is joined without being split.
    """
    skew_key = on[0]
    num_tasks = min(task_count(left.sparkSession), MAX_HOT_KEYS)
    salts_per_key = F.least(
        F.ceil(F.col("count") / users_per_salt), F.lit(4 * num_tasks)
    )
    hot_keys = (
        left.groupBy(skew_key)
        .count()
        .filter(F.col("count") > users_per_salt)
        .orderBy(F.desc("count"), skew_key)
        .limit(num_tasks)
        .select(skew_key, salts_per_key.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(F.broadcast(hot_keys), skew_key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_left = add_salt(left, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    # Repartition so the left side's small size cannot limit parallelism if the right is broadcast.
    return (
        repartition_by_cores(salted_left, *on, "_salt")
        .join(replicated_right, [*on, "_salt"], how)
        .drop("_salt")
    )
