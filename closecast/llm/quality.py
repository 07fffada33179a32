"""Quality filtering based on text statistics and per-host boilerplate detection.

Lines are compared by a 64-bit digest that ignores whitespace, ASCII case and digit values. A line
that appears in too many of a host's documents is removed as boilerplate. A document is rejected if
it fails the base rules or too little of it remains after boilerplate removal.

Text is scanned once and reduced to a few numbers per line. Only :func:`clean_documents` shuffles it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm import batches, corpus
from closecast.llm.batches import Words
from closecast.llm.corpus import DOC_KEY, DOC_KEY_FIELDS
from closecast.operators.partitioning import salted_join
from closecast.sources.folders import Folder, staging_folder

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

# A document is evaluated once for each host it appears under.
_DOC_HOST_KEY = [*DOC_KEY, "host"]
_PROFILE_FIELDS = (
    f"{DOC_KEY_FIELDS}, host long, doc_id long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, "
    "lines array<struct<digest: long, line_no: int, words: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and boilerplate detection.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated word trigrams.

    A line is boilerplate if its document frequency within a host exceeds both ``max_line_docs`` and
    ``max_line_share`` of that host's documents. A document is flagged ``depleted`` if less than
    ``min_left_share`` of its words remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 4
    max_line_share: float = 0.005
    min_left_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``host`` hash, ``doc_id``, ``kept`` flag and these metrics.

    * ``n_words``, ``word_chars``: number of words, and of code points in them.
    * ``n_symbols``: number of characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: number of non-blank lines that exactly duplicate an earlier line.
    * ``n_repeat_words``: number of words in trigrams that occur more than once in the text.
    * ``base_failed``, ``depleted``: the two rejection reasons.
    * ``removed_lines``, ``n_removed_words``: zero-based boilerplate line numbers and word count.

    A text without words fails the base rules. Rows with a null host are grouped as one host. Each
    distinct text counts once towards a line's document frequency, so exact duplicates do not turn
    each other into boilerplate and deduplication can still keep one of them.
    """
    rows = docs.select(*_doc_host_columns(host), corpus.doc_id(), corpus.text_bytes())
    with staging_folder(docs.sparkSession) as staging, corpus.small_arrow_batches(
        docs.sparkSession
    ):
        profiles = corpus.store(
            rows.mapInArrow(
                lambda batch_iter: map(
                    _profile_documents, batches.iter_slices(batch_iter)
                ),
                _PROFILE_FIELDS,
            ),
            staging,
        )
        n_words = F.col("n_words")
        n_removed = F.coalesce("n_removed_words", F.lit(0))
        is_repetitive = (
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        is_depleted = n_words - n_removed < rules.min_left_share * n_words
        results = profiles.join(
            _find_boilerplate(profiles, rules, staging), _DOC_HOST_KEY, "left"
        ).select(
            *profiles.drop("lines").columns,
            base_failed.alias("base_failed"),
            (~base_failed & ~is_depleted).alias("kept"),
            is_depleted.alias("depleted"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
                "removed_lines"
            ),
            n_removed.alias("n_removed_words"),
        )
        return corpus.store(results)


def clean_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with boilerplate removed from ``text``."""
    passed = (
        evaluate_quality(docs, host, rules)
        .filter("kept")
        .select(*_DOC_HOST_KEY, "removed_lines")
        .distinct()
    )
    rows = docs.select(*_doc_host_columns(host), F.struct("*").alias("row")).join(
        passed, _DOC_HOST_KEY
    )
    with_lines = rows.withColumn("lines", F.split("row.text", "\n"))
    retained_lines = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_lines, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return with_lines.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _doc_host_columns(host: str) -> list:
    return [
        *corpus.key_columns(),
        F.xxhash64(corpus.quoted_column(host).cast("string")).alias("host"),
    ]


def _find_boilerplate(
    profiles: DataFrame, rules: QualityRules, staging: Folder
) -> DataFrame:
    """Return the boilerplate line numbers and word count for each document that has any."""
    documents = profiles.select(*_DOC_HOST_KEY, "lines").dropDuplicates(_DOC_HOST_KEY)
    unique_texts = profiles.dropDuplicates(["text_key", "host"])
    digests = unique_texts.select(
        "host", F.explode(F.array_distinct("lines.digest")).alias("digest")
    )
    line_counts = digests.groupBy("digest", "host").agg(F.count("*").alias("line_docs"))
    repeated = corpus.store(
        line_counts.filter(F.col("line_docs") > rules.max_line_docs), staging
    )

    host_counts = unique_texts.groupBy("host").agg(F.count("*").alias("host_docs"))
    line_stats = salted_join(repeated, host_counts, ["host"], "digest")
    frequent = line_stats.filter(
        F.col("line_docs") > rules.max_line_share * F.col("host_docs")
    )
    boilerplate = corpus.store(frequent.select("digest", "host"), staging)

    # Without a broadcast, both sides are plain shuffles, so Spark can split skewed partitions.
    lines = documents.select(*_DOC_HOST_KEY, F.inline("lines"))
    removed = lines.join(corpus.broadcast_if_small(boilerplate), ["digest", "host"])
    return removed.groupBy(*_DOC_HOST_KEY).agg(
        F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
        F.sum("words").alias("n_removed_words"),
    )


def _profile_documents(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(rows["body"])

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    word_bytes = batches.segment_sums(words.ends - words.starts, words.bounds)
    return pa.record_batch(
        {
            **{name: rows[name] for name in (*_DOC_HOST_KEY, "doc_id")},
            "n_words": np.diff(words.bounds),
            "word_chars": word_bytes - count_per_doc(words.data & 0xC0 == 0x80),
            "n_symbols": count_per_doc(
                np.logical_or.reduce([words.data == byte for byte in SYMBOLS])
            ),
            "n_dup_lines": pa.array(
                map(_count_duplicate_lines, rows["body"].to_pylist()), pa.int64()
            ),
            "n_repeat_words": _count_repeated_words(words),
            "lines": _profile_lines(words),
        }
    )


def _count_duplicate_lines(body: bytes) -> int:
    lines = [line for line in body.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes = words.hashes()
    doc_idx = batches.parent_indices(words.bounds)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigram_hashes = doc_idx[starts].view(np.uint64)
    for offset in range(3):
        trigram_hashes = (
            trigram_hashes * batches.HASH_MULTIPLIER + hashes[starts + offset]
        )
    _, trigram_ids = batches.factorize(trigram_hashes)
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return batches.segment_sums(is_repeated, words.bounds)


def _profile_lines(words: Words) -> pa.Array:
    """Return the digest, line number and word count of each non-blank line, grouped by text."""
    normalized = batches.lower_case(words.data)
    normalized[normalized - np.uint8(ord("0")) < 10] = ord("0")
    bounds = words.line_bounds()
    digests = batches.sequence_hashes(words.hashes(normalized), bounds)

    doc_line_bounds = np.searchsorted(bounds, words.bounds)
    newlines = np.flatnonzero(words.data == 10)
    line_offsets = np.searchsorted(newlines, words.text_bounds)[
        batches.parent_indices(doc_line_bounds)
    ]
    line_numbers = np.searchsorted(newlines, words.starts[bounds[:-1]]) - line_offsets
    fields = [
        digests.view(np.int64),
        line_numbers.astype(np.int32),
        np.diff(bounds).astype(np.int32),
    ]
    lines = pa.StructArray.from_arrays(fields, ["digest", "line_no", "words"])
    return batches.list_column(lines, doc_line_bounds)
