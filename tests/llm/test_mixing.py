from collections import Counter, defaultdict

import numpy as np
import pytest

from closecast.llm import corpus, mixing
from closecast.llm.mixing import MixBudget
from closecast.llm.queries import CURRICULUM
from tests.llm import made_up

SCHEDULE_SCHEMA = "source string, weights array<double>"


def size():
    return corpus.word_count(corpus.text_or_empty())


def compute_expected_targets(sizes, weights, budget):
    """Compute per-source targets, redistributing the excess until none exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget.share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > budget.max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: budget.max_epochs * sizes[source] for source in over_cap}


@pytest.mark.parametrize(
    "budget", [MixBudget(1.5, 2), MixBudget(0.3, 1.5), MixBudget(9, 3)]
)
def test_source_totals_are_within_half_a_document_of_targets(spark, budget):
    rows = made_up.make_edge_case_rows()[:-4]
    rows += [
        (n, made_up.generate_text(n, n % 40), "hot" if n % 2 else f"é{n % 7}")
        for n in range(400)
    ]
    docs = made_up.table(spark, rows)
    plan = mixing.plan_mix(
        docs, size(), mixing.assign_schedules(docs, CURRICULUM), budget
    ).collect()
    assert Counter(entry.row[:3] for entry in plan) == Counter(rows)

    by_source = defaultdict(list)
    for entry in plan:
        assert entry.size == len(made_up.words(entry.row.text))
        assert entry.taken <= np.ceil(budget.max_epochs) * entry.size
        by_source[entry.row.source].append(entry)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(entry.size for entry in by_source[source]) for source in sources
    }
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}, budget
    )
    for source, entries in by_source.items():
        assert {entry.source_size for entry in entries} == {sizes[source]}
        assert [entry.target for entry in entries] == pytest.approx(
            [targets[source]] * len(entries)
        )
        deviation = abs(sum(entry.taken for entry in entries) - targets[source])
        assert deviation <= max(entry.size for entry in entries) / 2 + 1e-6


def test_mix_follows_weight_schedules_over_training(spark):
    sources = ["fading", "late", "level", "unscheduled"]
    docs = made_up.table(spark, [(n, "a b", sources[n % 4]) for n in range(2400)])
    schedules = [("fading", [2.0, 0.0]), ("late", [0.0, 0.0, 4.0]), ("level", [1.0])]
    schedules += [("absent", [9.0])]
    mixed = mixing.mix(
        docs, size(), spark.createDataFrame(schedules, SCHEDULE_SCHEMA), MixBudget(1, 2)
    )
    assert mixed.dtypes == docs.dtypes
    source_order = [row.source for row in mixed.collect()]
    for t in (0.25, 0.5, 0.75, 1):
        expected = {
            "fading": 2 * t - t**2,
            "late": 4 * max(t - 0.5, 0) ** 2,
            "level": t,
        }
        counts = Counter(source_order[: round(800 * sum(expected.values()))])
        assert all(
            abs(counts[source] - 800 * expected.get(source, 0)) <= 1
            for source in sources
        )


def test_plan_is_independent_of_row_order_and_task_count(spark, monkeypatch):
    def collect_positions(rows):
        docs = made_up.table(spark, rows)
        plan = mixing.plan_mix(
            docs, size(), mixing.assign_schedules(docs, CURRICULUM), MixBudget(1, 2)
        )
        return Counter((entry.row, tuple(entry.positions)) for entry in plan.collect())

    baseline = collect_positions(made_up.make_edge_case_rows())
    monkeypatch.setattr(mixing, "task_count", lambda spark: 101)
    assert collect_positions(made_up.make_edge_case_rows()[::-1]) == baseline


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input_produces_empty_mix(spark, rows):
    docs = made_up.table(spark, rows)
    assert not mixing.mix(
        docs, size(), mixing.assign_schedules(docs, CURRICULUM), MixBudget()
    ).count()
