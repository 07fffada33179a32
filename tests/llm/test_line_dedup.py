import re
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from closecast.llm.batches import Words
from closecast.llm.line_dedup import SegmentationConfig, remove_duplicate_units
from tests.llm import made_up


def run_line_dedup(spark, rows, config=SegmentationConfig()):
    return remove_duplicate_units(made_up.table(spark, rows), config).collect()


@pytest.mark.parametrize(
    "kind, separator", [("line", r"\n"), ("paragraph", r"\n\s*\n")]
)
def test_keeps_only_first_occurrence_of_each_unit(spark, kind, separator):
    rows = list({row[0]: row for row in made_up.make_edge_case_rows()}.values())
    rows += [(50, "A b\n\nc\n \na  B\nc\n\nc", "s"), (51, "c\nnew\n\nA B", "s")]
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(
        rows, key=lambda row: made_up.doc_id_sort_key(row[0])
    ):
        units = [
            unit for unit in map(made_up.words, re.split(separator, text or "")) if unit
        ]
        retained_units = []
        for unit in units:
            if made_up.lower(" ".join(unit)) not in seen:
                seen.add(made_up.lower(" ".join(unit)))
                retained_units.append(unit)
        expected[doc_id] = (
            len(units),
            len(units) - len(retained_units),
            sum(retained_units, []),
        )

    result = run_line_dedup(
        spark, rows, SegmentationConfig(kind, wrap_words=None, min_run_words=1)
    )
    actual = {
        r.doc_id: (r.n_units, r.n_removed_units, made_up.words(r.text)) for r in result
    }
    assert actual == expected


def split_at_min_hash(unit, window_size):
    """Split a unit before the word with the minimum hash in each sliding window."""
    hashes = Words.of(pa.array([" ".join(unit).encode()])).lower_case_hashes() % 2**32
    windows = (range(i, i + window_size) for i in range(len(unit) - window_size + 1))
    boundaries = {
        0,
        len(unit),
        *(min(window, key=hashes.__getitem__) for window in windows),
    }
    return [unit[start:stop] for start, stop in pairwise(sorted(boundaries))]


@pytest.mark.parametrize(
    "kind, separator", [("line", r"\n"), ("paragraph", r"\n\s*\n")]
)
def test_default_config_matches_sequential_reference(spark, kind, separator):
    rows = list({row[0]: row for row in made_up.make_edge_case_rows()}.values())
    for n in range(80):
        line = made_up.generate_text(700 + n % 40, 1 + n % 40)
        rows += [(200 + n, f"top{n}\n\n{line}\n\nend{n}", "s"), (300 + n, line, "s")]
    config = SegmentationConfig(kind)
    seen = Counter()
    expected = {}

    def is_duplicate(level, words):
        key = level, made_up.lower(" ".join(words))
        seen[key] += 1
        return seen[key] > 1

    for doc_id, text, _ in sorted(
        rows, key=lambda row: made_up.doc_id_sort_key(row[0])
    ):
        fragments, retained = [], []
        for unit in filter(None, map(made_up.words, re.split(separator, text or ""))):
            is_dup_unit, parts = is_duplicate("unit", unit), split_at_min_hash(
                unit, config.wrap_words
            )
            fragments += [
                (is_duplicate("fragment", part), is_dup_unit, part) for part in parts
            ]
        for is_dup_run, (*run,) in groupby(fragments, key=lambda fragment: fragment[0]):
            if (
                not is_dup_run
                or sum(len(part) for *_, part in run) < config.min_run_words
            ):
                retained += [part for _, is_dup_unit, part in run if not is_dup_unit]
        expected[doc_id] = (
            len(fragments),
            len(fragments) - len(retained),
            sum(retained, []),
        )

    result = run_line_dedup(spark, rows, config)
    actual = {
        r.doc_id: (r.n_units, r.n_removed_units, made_up.words(r.text)) for r in result
    }
    assert actual == expected
    assert all(actual[200 + n][2] == [f"top{n}", f"end{n}"] for n in range(40, 80))
    assert not any(actual[300 + n][2] for n in range(80))


def test_keeps_new_line_that_matches_fragment_of_earlier_line(spark):
    long_line = made_up.generate_text(1, 60)
    line = " ".join(
        split_at_min_hash(made_up.words(long_line), SegmentationConfig().wrap_words)[1]
    )
    result = run_line_dedup(
        spark, [(1, long_line, "s"), (2, line, "s"), (3, line, "s")]
    )
    assert {row.doc_id: row.text for row in result} == {1: long_line, 2: line, 3: ""}


def test_removed_spans_are_byte_offsets_into_original_text(spark):
    rows = made_up.make_edge_case_rows()
    result = run_line_dedup(spark, rows)
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert sum(row.n_removed_bytes > 0 for row in result) >= 8
    for row in result:
        candidates = []
        for body in (
            bytearray((text or "").encode()) for n, text, _ in rows if n == row.doc_id
        ):
            for span in reversed(row.removed_spans):
                del body[span.start : span.end]
            candidates.append(bytes(body))
        assert row.text.encode() in candidates
        assert row.n_removed_bytes == sum(
            span.end - span.start for span in row.removed_spans
        )


def test_removes_duplicate_passages_in_long_lines_but_keeps_short_phrases(spark):
    rows = []
    for n in range(80):
        passage = made_up.generate_text(1000 + n % 40, 48)
        text = f"{made_up.generate_text(2 * n, 20 + n)} {passage} {made_up.generate_text(2 * n + 1, 30)}"
        rows.append((n, f"{text} All rights reserved.", "s"))
    for row in run_line_dedup(spark, rows):
        assert row.text.endswith(" All rights reserved.")
        n_removed = len(made_up.words(rows[row.doc_id][1])) - len(
            made_up.words(row.text)
        )
        assert (
            row.text == rows[row.doc_id][1]
            if row.doc_id < 40
            else 25 <= n_removed <= 52
        )


def test_removing_a_line_does_not_merge_adjacent_lines(spark):
    rows = [(1, "x y", "s"), (2, "x y\na\nx y\nb\nx y", "s")]
    texts = {
        row.doc_id: row.text
        for row in run_line_dedup(spark, rows, SegmentationConfig(min_run_words=1))
    }
    assert texts == {1: "x y", 2: "a\nb"}


def test_rows_sharing_a_doc_id_are_deduplicated_only_if_texts_differ(spark):
    first = made_up.generate_text(1, 60)
    second = made_up.generate_text(2, 60)
    rows = [
        (1, first, "s"),
        (1, first, "s"),
        (2, f"a\n{second}", "s"),
        (2, f"b\n{second}", "s"),
    ]
    outcomes = Counter(
        (row.doc_id, row.n_removed_bytes > 0) for row in run_line_dedup(spark, rows)
    )
    assert outcomes == {(1, False): 2, (2, False): 1, (2, True): 1}


def test_empty_table(spark):
    assert not run_line_dedup(spark, [])
