"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output documents and the input folder.
All stages except the last preserve the input columns. See ``closecast.llm`` and each operator for
how nulls, blank texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm import (
    corpus,
    exact_dedup,
    jaccard,
    mixing,
    packing,
    quality,
    queries,
)
from closecast.llm.tokens import ByteLevelTokenizer
from closecast.sources.folders import staging_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy texts."""
    cleaned_df = quality.clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per group, with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the curriculum, returning one row per occurrence in training order."""
    schedules = mixing.assign_schedules(docs, queries.CURRICULUM)
    return mixing.mix(
        docs, corpus.word_count(corpus.text_or_empty()), schedules, queries.MIX_BUDGET
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into sequences, with ids in training order."""
    packed_df = packing.pack(corpus.in_stored_order(docs), ByteLevelTokenizer())
    return queries.with_checksums(packed_df)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with staging_folder(spark) as staging_dir:
        for _, stage in upstream_stages:
            docs = corpus.store(stage(spark, docs, sf_dir), staging_dir)
        return corpus.store(final_stage(spark, docs, sf_dir))
