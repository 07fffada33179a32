"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of the minimum length. No corpus-wide suffix array is needed as long as
identical windows are co-located in one shard:

1. A window's *anchor* is its minimizer: the minimum hash among its substrings of about half its
   length. Identical windows have the same anchor, so a window whose anchor occurs in no other
   document cannot be a duplicate.
2. Each shared anchor is assigned an *owner*, the label of one of the texts that contain it.
   Consecutive windows with the same owner form a *passage*. A copied paragraph is therefore
   shuffled once, as a unit, to the same shard as its original.
3. Passages are sharded by owner and suffix-sorted. Adjacent suffixes whose common prefix reaches
   the minimum length are identical windows, and all but those with the smallest id are removed.
4. A skewed owner, such as boilerplate, is salted across several shards. These shards first exchange
   the smallest id for each of their distinct windows.

Hashes are only used for partitioning. Every match is verified on the bytes themselves.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm import batches, corpus, exchange, suffix_array
from closecast.llm.corpus import DOC_KEY, DOC_KEY_FIELDS
from closecast.operators.partitioning import task_count
from closecast.sources.folders import staging_folder

MIN_LENGTH = 50

# Texts are split into overlapping pieces of this many windows, so text length is not a constraint.
PIECE_WINDOWS = 8192
SHARD_BYTES = 512 << 10

# Small inputs use smaller shards so that every task gets some, down to a minimum shard size.
SHARDS_PER_TASK = 2
MIN_SHARE_BYTES = 64 << 10

_CACHE_BYTES = 128 << 10

_ANCHOR_DTYPE = np.dtype([("hash", "u8"), ("label", "i4"), ("shared", "?")])
_ANCHOR_OWNER_DTYPE = np.dtype([("hash", "u8"), ("label", "i4")])
_PASSAGE_FIELDS = f"owner int, {DOC_KEY_FIELDS}, offset long, body binary"
_RANGE_FIELDS = f"{DOC_KEY_FIELDS}, start long, end long"
_RESULT_FIELDS = "doc_id long, n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed_spans`` and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also
    occurs in a document with a smaller id. Matches are found on the original input and never cross
    document boundaries. Spans are half-open, sorted and maximal. They may end mid-character, so
    ``kept`` is binary. Duplicates within a document, or among rows with equal or null ids, are kept.
    """
    if min_length < 2:
        raise ValueError("Repeats have to be at least two bytes long.")
    with staging_folder(docs.sparkSession) as staging_dir:
        passages = corpus.store(_find_candidate_passages(docs, min_length), staging_dir)
        owner_sizes = passages.groupBy("owner").agg(
            F.sum(F.length("body")).alias("bytes")
        )
        shards = assign_shards(
            passages, corpus.store(owner_sizes, staging_dir), shard_bytes
        )
        ranges_by_doc = _find_duplicate_ranges(shards, min_length).groupBy(*DOC_KEY)
        ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
        removals = corpus.store(ranges_by_doc.agg(ranges))

    rows = docs.select(*corpus.key_columns(), corpus.doc_id(), corpus.text_bytes())
    joined = rows.join(removals.hint("merge"), DOC_KEY, "left").select(
        "doc_id", "body", "ranges"
    )
    return joined.mapInArrow(
        lambda batch_iter: map(_remove_spans, batches.iter_slices(batch_iter)),
        _RESULT_FIELDS,
    )


def assign_shards(
    passages: DataFrame, owner_sizes: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign each passage a shard id in ``chunk``. Skewed owners get salted, negative ids."""
    total_bytes = owner_sizes.agg(F.sum("bytes")).first()[0] or 0
    target_bytes = total_bytes // (
        SHARDS_PER_TASK * task_count(owner_sizes.sparkSession)
    )
    shard_bytes = min(shard_bytes, max(target_bytes, MIN_SHARE_BYTES))
    skewed_owners = owner_sizes.filter(F.col("bytes") > shard_bytes)
    salt = F.pmod(F.xxhash64(*DOC_KEY, "offset"), F.ceil(F.col("bytes") / shard_bytes))
    salted_shard = -1 - F.shiftleft(F.col("owner").cast("long"), 32) - salt
    hashed_shard = F.pmod(
        F.xxhash64("owner"),
        F.lit(corpus.hash_bucket_count(owner_sizes, total_bytes, shard_bytes)),
    )
    return passages.join(
        corpus.broadcast_if_small(skewed_owners), "owner", "left"
    ).select(
        *DOC_KEY,
        "offset",
        "body",
        F.coalesce(salted_shard, hashed_shard).alias("chunk"),
    )


def _find_candidate_passages(docs: DataFrame, length: int) -> DataFrame:
    distinct = exchange.DistinctTexts(docs)
    offsets = F.sequence(F.lit(0), F.length("body") - length, F.lit(PIECE_WINDOWS))
    substrings = F.transform(
        offsets, lambda pos: F.substring("body", pos + 1, PIECE_WINDOWS + length - 1)
    )
    pieces = (
        distinct.texts.filter(F.length("body") >= length)
        .select(*DOC_KEY, F.posexplode(substrings).alias("piece", "body"))
        .select(
            *DOC_KEY,
            (F.col("piece").cast("long") * PIECE_WINDOWS).alias("offset"),
            "body",
        )
        .withColumn("label", F.shiftrightunsigned(F.hash(*DOC_KEY, "offset"), 1))
    )
    chunks = exchange.assign_chunks(pieces, [*DOC_KEY, "offset"], distinct.total_bytes)
    num_buckets = corpus.hash_bucket_count(
        docs, 4 * distinct.total_bytes // length, exchange.BUCKET_RECORDS
    )

    def build_passages(rows: pa.Table, anchor_owners: np.ndarray) -> pa.Table:
        order = np.argsort(anchor_owners["hash"])
        anchors = anchor_owners["hash"][order]
        labels = anchor_owners["label"][order]
        batch_iter = batches.iter_slices([rows], _CACHE_BYTES)
        return pa.concat_tables(
            _extract_passages(batch, anchors, labels, length) for batch in batch_iter
        )

    requests = exchange.build_requests(
        chunks, lambda rows: _distinct_anchors(rows, length), num_buckets
    )
    responses = exchange.process_requests(
        requests, _ANCHOR_DTYPE, _resolve_anchor_owners
    )
    return exchange.apply_responses(
        chunks, responses, _ANCHOR_OWNER_DTYPE, build_passages, _PASSAGE_FIELDS
    )


def _anchor_runs(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return (anchor, piece index, start, exclusive stop) per run of windows sharing an anchor."""
    width = length // 16 * 8 or length // 2
    block_hashes = batches.mix64(
        batches.uint64_windows(data) & batches.LOW_BYTE_MASKS[min(width, 8)]
    )
    count = len(data) - width + 1
    hashes = block_hashes[:count]
    for offset in range(8, width, 8):
        hashes = (
            hashes * batches.HASH_MULTIPLIER + block_hashes[offset : offset + count]
        )
    anchors = batches.sliding_min(hashes, length - width + 1)

    runs = batches.distinct(np.concatenate([batches.run_bounds(anchors), bounds[:-1]]))
    piece_idx = batches.parent_indices(np.searchsorted(runs[:-1], bounds))
    starts = runs[:-1]
    stops = np.minimum(runs[1:], bounds[piece_idx + 1] - length + 1)
    is_valid = starts < stops
    return (
        batches.mix64(anchors[starts[is_valid]]),
        piece_idx[is_valid],
        starts[is_valid],
        stops[is_valid],
    )


def _distinct_anchors(pieces: pa.Table, length: int) -> np.ndarray:
    """Return a chunk's distinct anchors with their minimum labels, flagging those shared by ids."""
    batch_results = []
    for batch in batches.iter_slices([pieces], _CACHE_BYTES):
        anchors, piece_idx, _, _ = _anchor_runs(
            *batches.flatten_binary(batch["body"]), length
        )
        batch_results.append(
            (
                anchors,
                batch["label"].to_numpy()[piece_idx],
                batch["doc_rank"].to_numpy()[piece_idx],
            )
        )
    anchors, labels, ranks = map(np.concatenate, zip(*batch_results))
    order = np.argsort(anchors)
    anchors = anchors[order]
    labels = labels[order]
    ranks = ranks[order]
    group_starts = batches.run_bounds(anchors)[:-1]
    is_shared = np.minimum.reduceat(ranks, group_starts) < np.maximum.reduceat(
        ranks, group_starts
    )
    min_labels = np.minimum.reduceat(labels, group_starts)
    return np.rec.fromarrays(
        [anchors[group_starts], min_labels, is_shared], dtype=_ANCHOR_DTYPE
    )


def _resolve_anchor_owners(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of shared anchor records and each anchor's owner (its minimum label)."""
    order = np.argsort(np.ascontiguousarray(sightings["hash"]))
    sightings = sightings.take(order)
    bounds = batches.run_bounds(sightings["hash"])
    counts = np.diff(bounds)
    owners = np.repeat(np.minimum.reduceat(sightings["label"], bounds[:-1]), counts)
    is_shared = sightings["shared"] | np.repeat(counts > 1, counts)
    responses = np.rec.fromarrays(
        [sightings["hash"][is_shared], owners[is_shared]], dtype=_ANCHOR_OWNER_DTYPE
    )
    return order[is_shared], responses


def _extract_passages(
    pieces: pa.Table, shared_anchors: np.ndarray, labels: np.ndarray, length: int
) -> pa.Table:
    data, bounds = batches.flatten_binary(pieces["body"])
    anchors, piece_idx, starts, stops = _anchor_runs(data, bounds, length)
    owners = batches.lookup_sorted(shared_anchors, labels, anchors, -1)
    runs = batches.run_bounds(piece_idx, owners)
    has_owner = owners[runs[:-1]] >= 0
    first = runs[:-1][has_owner]
    last = runs[1:][has_owner] - 1
    piece_idx, starts, ends = piece_idx[first], starts[first], stops[last] + length - 1
    return pa.table(
        {
            "owner": owners[first],
            **{name: pieces[name].take(piece_idx) for name in DOC_KEY},
            "offset": pieces["offset"].to_numpy()[piece_idx]
            + starts
            - bounds[piece_idx],
            "body": pa.array(
                [data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()
            ),
        }
    )


class _WindowIndex:
    """A sorted index of the windows in a shard's passages, with identical windows grouped."""

    def __init__(self, passages: pa.Table, length: int):
        self.data, self.bounds = batches.flatten_binary(passages["body"])
        self.passage = batches.parent_indices(self.bounds)
        in_bounds = np.arange(len(self.data)) + length <= self.bounds[self.passage + 1]
        suffixes = suffix_array.sort_suffixes(self.data, length)
        self.starts = suffixes[in_bounds[suffixes]]
        is_new_group = (
            suffix_array.common_prefix_lengths(self.data, self.starts, length) < length
        )
        self.firsts = np.flatnonzero(is_new_group)
        self.group = np.cumsum(is_new_group) - 1
        self.ranks = passages["doc_rank"].to_numpy()[self.passage[self.starts]]
        self.earliest = np.minimum.reduceat(self.ranks, self.firsts)


def _find_duplicate_ranges(shards: DataFrame, length: int) -> DataFrame:
    request_dtype = np.dtype(
        [("hash", "u8"), ("text", f"V{length}"), ("doc_rank", "i8"), ("group", "i4")]
    )

    def summarize_windows(passages: pa.Table) -> np.ndarray:
        windows = _WindowIndex(passages, length)
        starts = windows.starts[windows.firsts]
        texts = np.lib.stride_tricks.sliding_window_view(windows.data, length)[starts]
        hashes = np.zeros(len(texts), np.uint64)
        for byte_column in texts.T:
            hashes = hashes * batches.HASH_MULTIPLIER + byte_column
        fields = (
            batches.mix64(hashes),
            texts.view(request_dtype["text"])[:, 0],
            windows.earliest,
        )
        return np.rec.fromarrays([*fields, np.arange(len(texts))], dtype=request_dtype)

    def build_ranges(passages: pa.Table, duplicate_groups: np.ndarray) -> pa.Table:
        return _duplicate_byte_ranges(passages, duplicate_groups, length)

    salted = shards.filter(F.col("chunk") < 0)
    num_buckets = corpus.hash_bucket_count(
        salted, corpus.total_bytes(salted), exchange.BUCKET_RECORDS
    )
    responses = exchange.process_requests(
        exchange.build_requests(salted, summarize_windows, num_buckets),
        request_dtype,
        _find_cross_shard_duplicates,
    )
    return exchange.apply_responses(
        shards, responses, request_dtype["group"], build_ranges, _RANGE_FIELDS
    )


def _find_cross_shard_duplicates(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and the group ids of windows that have a smaller doc id in another shard."""
    texts, text_idx = np.unique(claims["text"], return_inverse=True)
    min_ranks = np.full(len(texts), corpus.NULL_ID_RANK)
    np.minimum.at(min_ranks, text_idx, claims["doc_rank"])
    is_duplicate = claims["doc_rank"] > min_ranks[text_idx]
    return is_duplicate, claims["group"][is_duplicate]


def _duplicate_byte_ranges(
    passages: pa.Table, duplicate_groups: np.ndarray, length: int
) -> pa.Table:
    """Return the byte range of each run of duplicate windows, as offsets into its document."""
    windows = _WindowIndex(passages, length)
    is_cross_shard_duplicate = np.zeros(len(windows.earliest), bool)
    is_cross_shard_duplicate[duplicate_groups] = True
    is_duplicate = np.zeros(len(windows.data), bool)
    is_local_duplicate = windows.ranks > windows.earliest[windows.group]
    is_duplicate[windows.starts] = (
        is_local_duplicate | is_cross_shard_duplicate[windows.group]
    )

    runs = batches.run_bounds(is_duplicate)
    starts = runs[:-1][is_duplicate[runs[:-1]]]
    stops = runs[1:][is_duplicate[runs[:-1]]]
    passage_idx = windows.passage[starts]
    shift = passages["offset"].to_numpy()[passage_idx] - windows.bounds[passage_idx]
    keys = {name: passages[name].take(passage_idx) for name in DOC_KEY}
    return pa.table(
        {**keys, "start": starts + shift, "end": stops + shift + length - 1}
    )


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each row's sorted ranges into spans and remove them from its text."""
    bodies = rows["body"].to_pylist()
    removed_spans = []
    deduped_bodies = []
    for body, ranges in zip(bodies, rows["ranges"].to_pylist()):
        spans = []
        for byte_range in ranges or ():
            if spans and byte_range["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], byte_range["end"])
            else:
                spans.append(byte_range)
        gaps = pairwise([{"end": 0}, *spans, {"start": len(body)}])
        deduped_bodies.append(
            b"".join(body[left["end"] : right["start"]] for left, right in gaps)
        )
        removed_spans.append(spans)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": pa.array(map(len, bodies), pa.int64()),
            "removed_spans": pa.array(removed_spans, rows["ranges"].type),
            "kept": pa.array(deduped_bodies, pa.binary()),
        }
    )
