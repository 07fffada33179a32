"""Exact deduplication by deterministic block naming, using only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer ID
(the ``name`` column). Adjacent IDs are then paired and the pairs assigned IDs in the same way, level
by level, until each text is reduced to one ID (Karp, Miller and Rosenberg, 1972). Equality is always
determined by comparing contents, so different texts never collide. The text is shuffled once, and
each subsequent level shuffles half as many integers as the previous one.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm import corpus
from closecast.llm.corpus import DOC_KEY
from closecast.operators.partitioning import salted_join
from closecast.sources.folders import staging_folder

BLOCK_BYTES = 4096

# Number of independent sort runs. A symbol's ID encodes its run and its rank within that run.
SORT_RUNS = 2**24

# Symbols with a frequency of at least 1 / MAX_HOT_KEYS could cause skew, so they get their IDs from
# a broadcast lookup table. These hot keys are detected by sampling, which affects only where an ID
# is assigned, never which symbols are equal.
MAX_HOT_KEYS = 2048
HOT_SAMPLE_SHARE = 0.01
HOT_KEY_SAMPLE_COUNT = 3

# A text's identity encodes its final symbol ID and the level at which that ID was assigned.
MAX_LEVELS = 64


def assign_text_ids(docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``DOC_KEY``, ``doc_id``, ``text_sha256`` and an integer ``identity`` per input row.

    Two rows share an identity if and only if their texts are equal after lowercasing A to Z.
    Identities are valid only within one call; the digest of the lowercased text is stable.
    """
    with staging_folder(docs_df.sparkSession) as staging:
        sample_df = _split_into_blocks(
            docs_df.sample(HOT_SAMPLE_SHARE, seed=0), block_bytes
        )
        level_dfs = [
            corpus.store(
                _assign_symbol_ids(_split_into_blocks(docs_df, block_bytes), sample_df),
                staging,
            )
        ]
        max_width = level_dfs[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_width - 1).bit_length()):
            pairs_df = _pair_adjacent_ids(level_dfs[-1])
            level_dfs.append(
                corpus.store(
                    _assign_symbol_ids(
                        pairs_df, pairs_df.sample(HOT_SAMPLE_SHARE, seed=0)
                    ),
                    staging,
                )
            )

        identity_dfs = [
            ids_df.filter(F.col("width") == 1).select(
                *DOC_KEY, (F.col("name") * MAX_LEVELS + level).alias("identity")
            )
            for level, ids_df in enumerate(level_dfs)
        ]
        digests_df = (
            level_dfs[0]
            .filter(F.col("position") == 0)
            .select(*DOC_KEY, "doc_id", "text_sha256")
        )
        return corpus.store(
            digests_df.join(reduce(DataFrame.union, identity_dfs).distinct(), DOC_KEY)
        )


def find_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a report of exact duplicates with one row per input row.

    Columns: ``DOC_KEY``, ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Each duplicate group retains the document with the largest ID, or a null ID only if all are null.
    Null and empty texts form one group. ``group_size`` counts all rows, including duplicates. Ties
    between texts that differ only in case and share the largest ID are broken deterministically.
    """
    text_ids_df = assign_text_ids(docs_df, block_bytes)
    candidate = F.struct("doc_id", "text_key")
    groups_df = text_ids_df.groupBy("identity").agg(
        F.max(candidate).alias("winner"), F.count("*").alias("group_size")
    )
    return salted_join(text_ids_df, groups_df, ["identity"], "doc_rank").select(
        *DOC_KEY,
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (candidate == F.col("winner")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one unchanged row per duplicate group, as chosen by :func:`find_exact_duplicates`."""
    return corpus.filter_by_keys(
        docs_df, find_exact_duplicates(docs_df, block_bytes).filter("kept")
    )


def _split_into_blocks(docs_df: DataFrame, size: int) -> DataFrame:
    """Explode each text into ``width`` blocks, each a ``symbol`` with a zero-based ``position``.

    An empty text produces one empty block.
    """
    body = corpus.ascii_lower(corpus.text_or_empty()).cast("binary")
    texts_df = docs_df.select(
        *corpus.key_columns(), corpus.doc_id(), body.alias("body")
    ).withColumns(
        {
            "text_sha256": F.sha2("body", 256),
            "width": F.greatest(F.ceil(F.length("body") / size), F.lit(1)).cast("int"),
        }
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.substring("body", i * size + 1, size),
    )
    exploded_df = texts_df.select(
        "*", F.posexplode(blocks).alias("position", "symbol")
    ).drop("body")
    return exploded_df.withColumn(
        "text_sha256", F.when(F.col("position") == 0, F.col("text_sha256"))
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent IDs into next-level symbols for texts that still have more than one ID.

    A trailing unpaired ID is padded with 0.
    """
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(0))
        for parity in (0, 1)
    )
    return (
        ids_df.filter(F.col("width") > 1)
        .groupBy(
            *DOC_KEY,
            F.shiftright(F.col("width") + 1, 1).alias("width"),
            F.shiftright("position", 1).alias("pair"),
        )
        .agg(F.struct(left.alias("left"), right.alias("right")).alias("symbol"))
        .withColumnRenamed("pair", "position")
    )


def _assign_symbol_ids(symbols_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Replace ``symbol`` with ``name``, a positive ID that is unique to each distinct symbol."""
    counts_df = sample_df.groupBy("symbol").count()
    hot_threshold = counts_df.agg(F.sum("count") / MAX_HOT_KEYS).scalar()
    hot_keys_df = counts_df.filter(
        F.col("count") >= F.greatest(hot_threshold, F.lit(HOT_KEY_SAMPLE_COUNT))
    ).select("symbol", F.row_number().over(Window.orderBy("symbol")).alias("hot_name"))
    # Hot keys already have an ID, so null their symbol before the shuffle and spread their rows
    # across all runs.
    is_cold = F.col("hot_name").isNull()
    run_hash = F.when(is_cold, F.xxhash64("symbol")).otherwise(
        F.xxhash64(*DOC_KEY, "position")
    )
    partitioned_df = symbols_df.join(
        F.broadcast(hot_keys_df), "symbol", "left"
    ).withColumns(
        {
            "run": F.pmod(run_hash, F.lit(SORT_RUNS)),
            "symbol": F.when(is_cold, F.col("symbol")),
        }
    )
    rank = F.dense_rank().over(Window.partitionBy("run").orderBy("symbol")).cast("long")
    symbol_id = F.coalesce("hot_name", rank * SORT_RUNS + F.col("run"))
    return partitioned_df.withColumn("name", symbol_id).drop(
        "symbol", "hot_name", "run"
    )
