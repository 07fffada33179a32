"""Deduplicate passages by hashing lines or paragraphs.

A *unit* is a line or paragraph, compared ignoring whitespace and ASCII case. Units are grouped by
their 64-bit digests across the whole corpus. Only the first occurrence is kept, ordered by document
id and then by position in the document. All other occurrences are removed, regardless of length.

Duplicate passages often occur in the middle of a long line, so units are also split into
*fragments* at content-defined word boundaries (winnowing; Schleimer, Wilkerson and Aiken, 2003). A
passage is then split the same way wherever it appears, except for fewer than ``wrap_words`` words
at each end. A fragment can be a single word, so within a non-duplicate unit only long runs of
duplicate fragments are removed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm import batches, corpus, exchange
from closecast.llm.batches import Words
from closecast.llm.corpus import DOC_KEY, DOC_KEY_FIELDS

_LINE_FEEDS = {"line": 1, "paragraph": 2}
_BYTES_PER_UNIT = 32

_OCCURRENCE_DTYPE = np.dtype([("hash", "u8"), ("doc_rank", "i8"), ("text_key", "i8")])
_RESULT_FIELDS = (
    f"{DOC_KEY_FIELDS}, doc_id long, n_units long, n_removed_units long, "
    "removed_spans array<struct<start: long, end: long>>, n_removed_bytes long, kept binary"
)


@dataclass(frozen=True)
class SegmentationConfig:
    """Text segmentation settings and the minimum run of duplicate fragments to remove.

    A fully duplicated unit is always removed. ``wrap_words=None`` disables splitting of long units.
    The defaults preserve common phrases within a line and detect every duplicate passage of at
    least 48 words.
    """

    kind: str = "line"
    wrap_words: int | None = 12
    min_run_words: int = 25

    def __post_init__(self):
        if self.kind not in _LINE_FEEDS:
            raise ValueError(
                f"A unit is one of {sorted(_LINE_FEEDS)}, not {self.kind!r}."
            )

    def cut(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unit and fragment bounds as word offsets, and the digests of both, in that
        order. A short unit forms a single fragment whose digest differs from the unit's.
        """
        hashes = words.lower_case_hashes()
        unit_bounds = words.line_bounds(_LINE_FEEDS[self.kind])
        fragment_bounds = unit_bounds
        if self.wrap_words:
            indexed_hashes = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
            window_mins = batches.sliding_min(indexed_hashes, self.wrap_words)
            unit_idx = batches.parent_indices(fragment_bounds)
            within_unit = (
                unit_idx[: len(window_mins)] == unit_idx[self.wrap_words - 1 :]
            )
            is_boundary = np.zeros(len(hashes) + 1, bool)
            is_boundary[fragment_bounds] = is_boundary[
                window_mins[within_unit] & 0xFFFFFFFF
            ] = True
            fragment_bounds = np.flatnonzero(is_boundary)
        digests = ~batches.sequence_hashes(
            hashes, unit_bounds
        ), batches.sequence_hashes(hashes, fragment_bounds)
        return unit_bounds, fragment_bounds, np.concatenate(digests)


def remove_duplicate_units(
    docs: DataFrame, config: SegmentationConfig = SegmentationConfig()
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_units``, ``n_removed_units``,
    ``n_removed_bytes``, ``removed_spans`` and the remaining ``text`` for each input row. A split
    unit counts once per fragment.

    Spans are half-open byte ranges in the original UTF-8 text. Each includes the whitespace on one
    side, and all other bytes are preserved. A text without words has no units and is returned
    unchanged; a null text becomes empty. Identical input rows do not count as duplicates of each
    other.
    """
    distinct_texts = exchange.DistinctTexts(docs)
    chunks = distinct_texts.chunks()
    estimated_records = distinct_texts.total_bytes // _BYTES_PER_UNIT
    num_buckets = corpus.hash_bucket_count(
        docs, estimated_records, exchange.BUCKET_RECORDS
    )

    def process_chunk(rows: pa.Table, duplicate_digests: np.ndarray) -> pa.Table:
        return _deduplicate_chunk(rows, duplicate_digests, config)

    requests = exchange.build_requests(
        chunks, lambda rows: _first_occurrences(rows, config), num_buckets
    )
    duplicates = exchange.process_requests(
        requests, _OCCURRENCE_DTYPE, _find_cross_chunk_duplicates
    )
    results = exchange.apply_responses(
        chunks, duplicates, np.dtype("u8"), process_chunk, _RESULT_FIELDS
    )
    return distinct_texts.per_row(results).select(
        "doc_id",
        "n_units",
        "n_removed_units",
        "n_removed_bytes",
        "removed_spans",
        F.col("kept").cast("string").alias("text"),
    )


def _slices_by_rank(rows: pa.Table) -> list[pa.Table]:
    return list(
        batches.iter_slices([rows.sort_by([(name, "ascending") for name in DOC_KEY])])
    )


def _first_occurrences(rows: pa.Table, config: SegmentationConfig) -> np.ndarray:
    """Return the first occurrence of each distinct unit and fragment in a chunk."""
    batch_occurrences = []
    for batch in _slices_by_rank(rows):
        words = Words.of(batch["body"])
        *segment_bounds, digests = config.cut(words)
        doc_idx = np.concatenate(
            [
                batches.parent_indices(np.searchsorted(bounds, words.bounds))
                for bounds in segment_bounds
            ]
        )
        keys = [batch[name].to_numpy()[doc_idx] for name in DOC_KEY]
        batch_occurrences.append(
            np.rec.fromarrays([digests, *keys], dtype=_OCCURRENCE_DTYPE)
        )
    occurrences = np.concatenate(batch_occurrences)
    return occurrences.take(np.unique(occurrences["hash"], return_index=True)[1])


def _find_cross_chunk_duplicates(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask and digests of occurrences that another chunk has in an earlier document."""
    digests, inverse = batches.factorize(np.ascontiguousarray(claims["hash"]))
    is_earliest = np.ones(len(claims), bool)
    for name in DOC_KEY:
        min_keys = np.full(len(digests), corpus.NULL_ID_RANK)
        np.minimum.at(min_keys, inverse[is_earliest], claims[name][is_earliest])
        is_earliest &= claims[name] == min_keys[inverse]
    return ~is_earliest, claims["hash"][~is_earliest]


def _deduplicate_chunk(
    rows: pa.Table, duplicate_digests: np.ndarray, config: SegmentationConfig
) -> pa.Table:
    slices = _slices_by_rank(rows)
    words = [Words.of(batch["body"]) for batch in slices]
    unit_bounds, fragment_bounds, digests = zip(*map(config.cut, words))

    # Prepend the cross-chunk duplicates so that any digest after its first occurrence is a duplicate.
    ordered_digests = [duplicate_digests, *digests]
    is_duplicate = np.ones(sum(map(len, ordered_digests)), bool)
    is_duplicate[np.unique(np.concatenate(ordered_digests), return_index=True)[1]] = (
        False
    )
    slice_masks = np.split(
        is_duplicate, np.cumsum([len(hashes) for hashes in ordered_digests])
    )[1:-1]
    return pa.concat_tables(
        _remove_spans(*args, config.min_run_words)
        for args in zip(slices, words, unit_bounds, fragment_bounds, slice_masks)
    )


def _remove_spans(
    batch: pa.Table,
    words: Words,
    unit_bounds: np.ndarray,
    fragment_bounds: np.ndarray,
    is_duplicate: np.ndarray,
    min_words: int,
) -> pa.Table:
    doc_fragment_bounds = np.searchsorted(fragment_bounds, words.bounds)
    doc_idx = batches.parent_indices(doc_fragment_bounds)
    is_duplicate_unit, is_duplicate_fragment = np.split(
        is_duplicate, [len(unit_bounds) - 1]
    )
    runs = batches.run_bounds(doc_idx, is_duplicate_fragment)
    is_duplicate_passage = is_duplicate_fragment[runs[:-1]] & (
        np.diff(fragment_bounds[runs]) >= min_words
    )
    should_remove = np.repeat(
        is_duplicate_unit, np.diff(np.searchsorted(fragment_bounds, unit_bounds))
    )
    should_remove |= np.repeat(is_duplicate_passage, np.diff(runs))

    runs = batches.run_bounds(doc_idx, should_remove)
    is_removed_run = should_remove[runs[:-1]]
    run_starts = runs[:-1][is_removed_run]
    run_ends = runs[1:][is_removed_run]
    doc_run_bounds = np.searchsorted(run_starts, doc_fragment_bounds)
    starts, ends = _byte_spans(
        words,
        fragment_bounds[run_starts],
        fragment_bounds[run_ends],
        doc_idx[run_starts],
    )

    output = np.delete(
        words.data, batches.concat_ranges(starts, ends - starts)
    ).tobytes()
    removed_bytes = batches.segment_sums(ends - starts, doc_run_bounds)
    output_bounds = words.text_bounds - batches.lengths_to_offsets(removed_bytes)
    doc_offsets = words.text_bounds[doc_idx[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
            "n_units": np.diff(doc_fragment_bounds),
            "n_removed_units": batches.segment_sums(
                run_ends - run_starts, doc_run_bounds
            ),
            "removed_spans": batches.list_column(spans, doc_run_bounds),
            "n_removed_bytes": removed_bytes,
            "kept": pa.array(
                [output[a:b] for a, b in pairwise(output_bounds)], pa.binary()
            ),
        }
    )


def _byte_spans(
    words: Words, run_starts: np.ndarray, run_ends: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert runs of words to byte spans that include trailing whitespace. Leading whitespace is
    used instead if the run ends the document or removing it would otherwise join two lines.
    """
    line_bounds = words.line_bounds()
    extend_left = (run_ends == words.bounds[doc_idx + 1]) | (
        np.isin(run_ends, line_bounds) & ~np.isin(run_starts, line_bounds)
    )
    has_previous = run_starts > words.bounds[doc_idx]
    starts = np.where(
        extend_left & has_previous, words.ends[run_starts - 1], words.starts[run_starts]
    )
    return starts, np.where(
        extend_left, words.ends[run_ends - 1], np.append(words.starts, 0)[run_ends]
    )
