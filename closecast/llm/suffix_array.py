"""Two-stage suffix sorting of one shard of text (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successors) are sorted by comparing bytes. One scan
of the buckets then induces the order of the remaining, L-type suffixes. Finding duplicates of a
given length only requires sorting on that many bytes, so comparisons stop at ``depth``. The text is
treated as right-padded with zero bytes.
"""

from itertools import pairwise

import numpy as np

from closecast.llm import batches


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes."""
    runs = batches.run_bounds(data)
    symbols = data[runs[:-1]]
    run_lengths = np.diff(runs)
    is_s_type = np.zeros(len(symbols), bool)
    is_s_type[:-1] = symbols[:-1] < symbols[1:]
    s_suffixes = np.flatnonzero(np.repeat(is_s_type, run_lengths))
    return _induced_sort(
        data,
        _sort_directly(data, s_suffixes, depth),
        batches.concat_ranges(0, run_lengths),
    )


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, up to ``depth``."""
    blocks = np.ascontiguousarray(batches.uint64_windows(data, depth))
    lcp = np.zeros(len(suffixes), np.int32)
    still_matching = np.ones(len(suffixes), bool)[1:]
    for offset in range(0, depth, 8):
        suffix_blocks = blocks[offset:].take(suffixes)
        diff_bits = suffix_blocks[1:] ^ suffix_blocks[:-1]
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        lcp[1:] += equal_bytes * still_matching
        still_matching &= equal_bytes == 8
    return np.minimum(lcp, depth)


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes per pass. Each key packs the current rank and the next bytes."""
    blocks = np.ascontiguousarray(batches.uint64_windows(data, depth)).byteswap()
    step = (64 - max(len(starts).bit_length(), 1)) // 8
    keys = blocks.take(starts)
    order = np.argsort(keys)
    for offset in range(8, depth, step):
        starts = starts.take(order)
        keys = keys.take(order)
        ranks = np.zeros(len(starts), np.uint64)
        np.cumsum(keys[1:] != keys[:-1], out=ranks[1:])
        keys = ranks << 8 * step | blocks[offset:].take(starts) >> 64 - 8 * step
        order = np.argsort(keys, kind="stable")
    return starts.take(order)


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Place each bucket's L-type suffixes, ordered by successor, before its S-type suffixes."""
    s_bounds = batches.lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    queues = [[np.empty(0, np.int64)] for _ in range(256)]
    if len(data):
        queues[data[-1]].append(np.array([len(data) - 1]))

    buckets = []
    for symbol, (start, stop) in enumerate(pairwise(s_bounds)):
        # Suffixes in a run of one symbol share a bucket, ordered by distance from the run's end.
        run_ends = np.concatenate(queues[symbol])
        distances = batches.concat_ranges(1, run_offsets[run_ends])
        run_suffixes = np.repeat(run_ends, run_offsets[run_ends]) - distances
        run_suffixes = run_suffixes[np.argsort(distances, kind="stable")]
        buckets.append(np.concatenate([run_ends, run_suffixes, s_suffixes[start:stop]]))

        predecessors = buckets[-1][buckets[-1] > 0] - 1
        predecessors = predecessors[data[predecessors] > symbol]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for group_start, group_stop in pairwise(batches.run_bounds(data[predecessors])):
            queues[data[predecessors[group_start]]].append(
                predecessors[group_start:group_stop]
            )
    return np.concatenate(buckets)
