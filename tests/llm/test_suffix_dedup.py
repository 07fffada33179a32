import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import suffix_array, suffix_dedup
from tests.llm import made_up


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(byte_values, depth):
    data = np.array(byte_values, np.uint8)
    prefixes = [
        (bytes(byte_values) + bytes(depth))[i : i + depth]
        for i in range(len(byte_values))
    ]
    suffixes = suffix_array.sort_suffixes(data, depth)
    assert sorted(suffixes) == list(range(len(byte_values)))
    ordered = [prefixes[i] for i in suffixes]
    assert ordered == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    assert (
        suffix_array.common_prefix_lengths(data, suffixes, depth).tolist()
        == expected_lcp
    )


def brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    first_seen = {}
    for doc_id, body in sorted(
        encoded_docs, key=lambda row: made_up.doc_id_sort_key(row[0])
    ):
        for i in range(len(body) - length + 1):
            first_seen.setdefault(body[i : i + length], made_up.doc_id_sort_key(doc_id))
    results = Counter()
    for doc_id, body in encoded_docs:
        dup_mask = [False] * len(body)
        for i in range(len(body) - length + 1):
            if first_seen[body[i : i + length]] < made_up.doc_id_sort_key(doc_id):
                dup_mask[i : i + length] = [True] * length
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(body)), dup_mask.__getitem__)
            if is_dup
        ]
        retained = bytes(byte for byte, is_dup in zip(body, dup_mask) if not is_dup)
        results[
            doc_id, len(body), tuple((run[0], run[-1] + 1) for run in runs), retained
        ] += 1
    return results


def run_suffix_dedup(spark, rows, *args):
    result = suffix_dedup.remove_duplicate_substrings(
        made_up.table(spark, rows), *args
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in result
    )


@pytest.mark.parametrize(
    "length, shard_bytes", [(50, 512 << 10), (50, 2000), (9, 20_000)]
)
def test_substring_dedup_matches_brute_force_on_edge_cases(spark, length, shard_bytes):
    rows = made_up.make_edge_case_rows()
    assert run_suffix_dedup(spark, rows, length, shard_bytes) == brute_force(
        rows, length
    )


def test_frequent_passage_split_across_shards_is_retained_once(spark):
    passage = made_up.generate_text(0, 20)
    ids = random.Random(0).sample(range(10_000), 300)
    rows = [
        (
            n,
            f"{made_up.generate_text(n + 1, 8)} {passage} {made_up.generate_text(-n, 3)}",
            "s",
        )
        for n in ids
    ]
    result = run_suffix_dedup(spark, rows, 50, 3000)
    assert result == brute_force(rows, 50)
    assert [
        doc_id for doc_id, _, _, retained in result if passage.encode() in retained
    ] == [min(ids)]


def test_skewed_key_is_split_even_if_it_fits_in_one_shard(spark):
    columns = (
        "id AS doc_rank",
        "0L AS text_key",
        "0L AS offset",
        "binary(space(100)) AS body",
    )
    passages = spark.range(12_000).selectExpr(
        "int(if(id < 4000, 0, id)) AS owner", *columns
    )
    sizes = (
        passages.groupBy("owner").count().selectExpr("owner", "100 * count AS bytes")
    )
    rows = suffix_dedup.assign_shards(
        passages, sizes, suffix_dedup.SHARD_BYTES
    ).collect()
    assert sorted(row.doc_rank for row in rows) == [*range(12_000)]
    assert all((row.chunk < 0) == (row.doc_rank < 4000) for row in rows)
    assert max(Counter(row.chunk for row in rows).values()) < 1000


def test_matches_do_not_cross_document_boundaries(spark):
    text = made_up.generate_text(0, 30).encode("ascii", "ignore").decode()[:80]
    rows = [
        (1, text[:40], "s"),
        (2, text[40:], "s"),
        (3, text, "s"),
        (4, text[:49], "s"),
    ]
    assert all(not spans for _, _, spans, _ in run_suffix_dedup(spark, rows))


def test_empty_table(spark):
    assert not run_suffix_dedup(spark, [])
