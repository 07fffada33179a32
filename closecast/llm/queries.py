"""Queries that run each operator with its production settings on the tables in an input directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm import (
    corpus,
    exact_dedup,
    jaccard,
    language_model,
    line_dedup,
    mixing,
    packing,
    quality,
    suffix_dedup,
    toxicity,
    warc,
)
from closecast.llm.shingles import SimilarityConfig
from closecast.llm.tokens import ByteLevelTokenizer
from closecast.sources.folders import staging_folder

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=4, percent=85)

# Number of folds. One fold is held out of training to evaluate the model.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5

# Weights at the start, middle and end of training. They average 5, 2 and 1: the first schedule
# decays, the second is constant and the third ramps up.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0.5, 0.75, 2))
MIX_BUDGET = mixing.MixBudget(share=1.5, max_epochs=2)

EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY lowered)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""


def read_table(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def curriculum_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort the curriculum mix into training order and return each document's sampled word count,
    ``positions`` and ``steps``.
    """
    size = corpus.word_count(corpus.text_or_empty()).alias("size")
    doc_sizes = corpus.store(
        read_table(spark, input_dir).select(corpus.doc_id(), "source", size)
    )
    schedules = mixing.assign_schedules(doc_sizes, CURRICULUM)
    plan = mixing.plan_mix(doc_sizes, F.col("size"), schedules, MIX_BUDGET).drop(
        "taken"
    )
    # Document ids may be duplicated or null, so join the samples back on a surrogate key.
    row_with_key = F.col("row").withField("number", F.monotonically_increasing_id())
    plan = corpus.store(plan.withColumn("row", row_with_key))
    samples = mixing.add_step_numbers(mixing.sort_for_training(plan))
    sample_stats = samples.groupBy(F.col("row.number").alias("number")).agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("step")).alias("steps"),
    )
    sampled_words = F.coalesce("taken", F.lit(0)).alias("taken")
    steps = F.coalesce("steps", F.array()).alias("steps")
    return plan.join(
        sample_stats, F.col("row.number") == F.col("number"), "left"
    ).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "positions",
        steps,
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the member to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, input_dir)).drop(
        *corpus.DOC_KEY
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen lines and long passages from each text and report their locations."""
    return line_dedup.remove_duplicate_units(read_table(spark, input_dir))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and whether it passes the filter."""
    return quality.evaluate_quality(read_table(spark, input_dir)).drop(
        *corpus.DOC_KEY, "host"
    )


def repeated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report the spans and a result hash."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, input_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed_spans",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    clusters = jaccard.cluster_near_duplicates(
        read_table(spark, input_dir), NEAR_DUPLICATE_SIMILARITY
    )
    return clusters.drop(*corpus.DOC_KEY)


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's location and checksum."""
    pieces = packing.pack(read_table(spark, input_dir), ByteLevelTokenizer())
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that a loader can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each text's log10 probability under a unigram baseline and a trained model.

    The model is trained on 90% of the documents.
    """
    docs = read_table(spark, input_dir)
    held_out = corpus.in_first_fold(LANGUAGE_MODEL_FOLDS)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read back and index them."""
    with staging_folder(spark) as folder:
        warc.write_pages(
            read_table(spark, input_dir, "pages"), f"{folder.path}/archives"
        )
        pages, gaps = warc.index_pages(
            warc.read_archives(spark, f"{folder.path}/archives")
        )
    if gap := gaps.first():
        raise OSError(f"An archive that was just written is damaged: {gap}")
    return pages


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each text's toxicity with a neural network trained on the labels of 80% of the ids."""
    docs = read_table(spark, input_dir)
    held_out = corpus.in_first_fold(TOXICITY_FOLDS)
    classifier = toxicity.train(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = toxicity.score(docs, classifier)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
