"""Pack tokenised documents into training sequences using multiway differencing.

Each task packs its own documents one pool at a time, so tokens are never shuffled and documents
stay close to their position in the training order. Full-length sequences are split off long
documents first. The remaining pieces are partitioned into balanced bins, one per sequence, using
Karmarkar and Karp (1982). The bin count increases until the largest bin fits the capacity.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from closecast.llm import batches, corpus
from closecast.llm.tokens import ByteLevelTokenizer

# Batch sizes for tokenising text and for packing the resulting four-byte token ids.
TOKENIZING_BYTES = 6 << 20
POOL_BYTES = 2 << 20

# Maximum attempts to balance a pool by splitting pieces. After that, only the bin count increases.
MAX_SPLIT_ATTEMPTS = 12

# A sequence id is the partition id followed by this many bits for the index within the partition.
SEQUENCE_BITS = 32

PIECE_FIELDS = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold at most ``capacity`` tokens, and every document ends with ``end_id``.

    A document that fits in one sequence is split only if its pool's padding would otherwise exceed
    ``padding_share``. With a share of 1, such documents are never split.
    """

    capacity: int = 2048
    end_id: int = 1
    padding_share: float = 0.005

    def __post_init__(self):
        if self.capacity < 1:
            raise ValueError("A sequence has to hold at least one token.")


def pack(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian uint32.

    Every input token is in exactly one piece, and a sequence's pieces are consecutive rows without
    gaps. Empty or null text yields only the end token. Duplicate rows are packed once per
    occurrence. Sequence ids increase with input order but are not consecutive across partitions.
    """
    broadcast_tokenizer = corpus.BroadcastModel(docs.sparkSession, tokenizer)

    def pack_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        for rows in batches.coalesce_batches(record_batches, TOKENIZING_BYTES):
            tokens = broadcast_tokenizer.value.encode(rows["body"], config.end_id)
            encoded = pa.table({"doc_id": rows["doc_id"], "body": tokens})
            for pool in batches.coalesce_batches(encoded.to_batches(), POOL_BYTES):
                pieces = _pack_pool(pool, config, next_id)
                next_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return docs.select(corpus.doc_id(), corpus.text_bytes()).mapInArrow(
        pack_partition, PIECE_FIELDS
    )


def karmarkar_karp_partition(lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign each length to one of ``n_bins`` bins so that the bin sums are nearly equal.

    Each length starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the largest bin of one with the smallest of the other, until one remains. A partition is
    a heap of its non-empty bins, each stored as a sum and the index of a representative item.
    """
    parent = np.arange(len(lengths))
    tiebreaker = count()
    partials = [
        (-n, next(tiebreaker), n, [(n, item)])
        for item, n in enumerate(lengths.tolist())
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        pair = heapq.heappop(partials), heapq.heappop(partials)
        (*_, small_heap), (_, _, max_sum, large_heap) = sorted(
            pair, key=lambda partial: len(partial[3])
        )
        smallest_bins = [
            heapq.heappop(large_heap)
            for _ in range(len(large_heap) + len(small_heap) - n_bins)
        ]
        for total, item in sorted(small_heap):
            if smallest_bins:
                other_total, other_item = smallest_bins.pop()
                total, parent[other_item] = total + other_total, item
            heapq.heappush(large_heap, (total, item))
            max_sum = max(max_sum, total)
        min_sum = large_heap[0][0] if len(large_heap) == n_bins else 0
        heapq.heappush(
            partials, (min_sum - max_sum, next(tiebreaker), max_sum, large_heap)
        )
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return np.unique(parent, return_inverse=True)[1]


def plan_packing(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split and bin-pack documents by length. Return the piece boundaries and sequence indices."""
    capacity = config.capacity
    doc_bounds = batches.lengths_to_offsets(lengths)
    piece_counts = -(-lengths // capacity)
    starts = np.repeat(
        doc_bounds[:-1], piece_counts
    ) + capacity * batches.concat_ranges(0, piece_counts)
    bounds = np.append(starts, doc_bounds[-1])
    min_bins = -(-int((lengths % capacity).sum()) // capacity)
    bin_budget = min_bins + int(config.padding_share * doc_bounds[-1] / capacity)

    n_bins, attempts = min_bins, 0
    while True:
        sizes = np.diff(bounds)
        short_idx = np.flatnonzero(sizes < capacity)
        bin_ids = karmarkar_karp_partition(sizes[short_idx], n_bins)
        overflow = np.bincount(bin_ids, sizes[short_idx]).astype(np.int64) - capacity
        if not (overflow > 0).any():
            sequence_idx = n_bins + np.arange(len(sizes))
            sequence_idx[short_idx] = bin_ids
            return bounds, batches.factorize(sequence_idx)[1]
        if n_bins < bin_budget or attempts == MAX_SPLIT_ATTEMPTS:
            n_bins += 1
        else:
            # Differencing needs small pieces to balance the bins, so split the longest piece of
            # each overfull bin by the amount that bin exceeds the mean.
            sorted_by_bin = short_idx[np.lexsort((sizes[short_idx], bin_ids))]
            longest = sorted_by_bin[np.cumsum(np.bincount(bin_ids)) - 1][overflow > 0]
            surplus = overflow[overflow > 0] - int(overflow.mean())
            split_points = bounds[longest + 1] - np.minimum(surplus, sizes[longest] - 1)
            bounds = np.union1d(bounds, split_points)
            attempts = attempts + 1


def _pack_pool(pool: pa.Table, config: PackingConfig, first_id: int) -> pa.RecordBatch:
    data, byte_bounds = batches.flatten_binary(pool["body"])
    ids = data.view("<u4")
    doc_bounds = byte_bounds // 4
    bounds, sequence_idx = plan_packing(np.diff(doc_bounds), config)

    order = np.argsort(sequence_idx, kind="stable")
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    sequence_idx = sequence_idx[order]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    offsets = batches.lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].combine_chunks().take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": lengths,
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": sequence_idx.astype(np.int64) + first_id,
            "offset": offsets[:-1]
            - offsets[batches.run_bounds(sequence_idx)[sequence_idx]],
            "ids": pa.array(
                [ids[start : start + n].tobytes() for start, n in zip(starts, lengths)]
            ),
        }
    )
