"""Sets of word shingles as sorted arrays of 64-bit hashes, and bitmaps that bound their overlap."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from closecast.llm import batches
from closecast.llm.batches import Words

MIN_BITMAP_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in ``words`` and the minimum Jaccard similarity to match, in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold lies above 0 and up to 100."
            )

    def sets(self, rows: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the shingle set of each ``body``. A text shorter than a shingle is one shingle."""
        for batch in batches.iter_slices([rows]):
            words = Words.of(batch["body"])
            word_counts = np.diff(words.bounds)
            padding = self.words - 1
            padded = np.insert(
                words.lower_case_hashes(), np.repeat(words.bounds[1:], padding), 0
            )
            shingle_counts = np.where(
                word_counts > 0, np.maximum(word_counts - padding, 1), 0
            )
            starts = batches.concat_ranges(
                words.bounds[:-1] + padding * np.arange(len(word_counts)),
                shingle_counts,
            )
            hashes = np.zeros(len(starts), np.uint64)
            for offset in range(self.words):
                hashes = hashes * batches.HASH_MULTIPLIER + padded[starts + offset]
            hashes = batches.mix64(hashes).view(np.int64)
            for start, stop in pairwise(batches.lengths_to_offsets(shingle_counts)):
                yield batches.distinct(hashes[start:stop])

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any match."""
        return -(-size * self.percent // 100)

    def bands(self, size: int) -> range:
        """Return a set's own size band and every lower band that could contain a match. Band ``k``
        covers sizes up to ``2^k``, so two matching sets always share the smaller set's band.
        """
        return range(
            (self.least_overlap(size) - 1).bit_length(), (size - 1).bit_length() + 1
        )

    def reached(self, overlap, size_sum):
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        return self.reached(np.count_nonzero(merged[1:] == merged[:-1]), len(merged))


def build_bitmap(shingles: np.ndarray, band: int) -> bytes:
    """Build an XOR bitmap, flipping one bit per shingle. Bitmaps in a band have the same width."""
    num_bits = max(MIN_BITMAP_BITS, 2 << band)
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates
) -> np.ndarray:
    """Return an upper bound on the overlap between the probe set and each candidate set.

    Each bit that differs between two bitmaps implies a shingle present in only one of the sets
    (Sandes, Teodoro and Melo, 2020).
    """
    hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    min_sizes = np.minimum(sizes[candidates], sizes[probe])
    return np.minimum(min_sizes, (sizes[candidates] + sizes[probe] - hamming) // 2)
