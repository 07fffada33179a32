import hashlib
import random
from collections import Counter, defaultdict

import pytest

from closecast.llm import exact_dedup
from tests.llm import made_up

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[made_up.lower(text)].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = max((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((n, keep_id, len(ids), n == keep_id, digest) for n in ids)
    return expected


def test_groups_edge_case_rows_by_lowercased_text(spark):
    rows = made_up.make_edge_case_rows()
    result_df = exact_dedup.find_exact_duplicates(made_up.table(spark, rows))
    assert made_up.collect_row_counts(result_df, *COLUMNS) == brute_force(rows)


@pytest.mark.parametrize("hot_share", [0.0, 0.2])
def test_distinct_texts_with_shared_blocks_are_not_duplicates(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(exact_dedup, "HOT_SAMPLE_SHARE", hot_share)
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("aAb", k=rng.randrange(12))), "s") for n in range(600)
    ]
    rows += [(n, "one third of all", "s") for n in range(600, 900)]
    result_df = exact_dedup.find_exact_duplicates(
        made_up.table(spark, rows), block_bytes=2
    )
    assert made_up.collect_row_counts(result_df, *COLUMNS) == brute_force(rows)


def test_dedup_keeps_one_unmodified_row_per_text(spark):
    rows = [
        (1, "a", "s"),
        (2, "A", "t"),
        (2, "A", "t"),
        (None, "b", None),
        (3, None, "s"),
    ]
    docs = made_up.table(spark, [*rows, (4, "c", "s"), (4, "C", "s")])
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    row_counts = made_up.collect_row_counts(deduped_df, "doc_id", "text", "source")
    assert row_counts.total() == 4 and row_counts.keys() > set(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert not exact_dedup.drop_exact_duplicates(made_up.table(spark, [])).collect()
