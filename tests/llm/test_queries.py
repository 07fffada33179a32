import os
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closecast.llm import corpus, queries
from tests.compare import assert_same_rows
from tests.llm import made_up


@pytest.fixture(scope="module")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.exact_copies, "documents", queries.EXACT_COPIES_SQL),
        (queries.archived_pages, "pages", queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact copies", "archived pages"],
)
def test_query_matches_reference_sql(spark, sample, query, table, statement):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
    assert_same_rows(query(spark, sample), conn.sql(statement).to_arrow_table())


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    scores = queries.language_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in scores
    )
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores if not row.held_out
    )
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_toxicity_classifier_beats_majority_baseline_on_held_out_documents(
    spark, sample
):
    scores = queries.toxicity_scores(spark, sample).filter("held_out")
    labeled_scores = scores.join(queries.read_table(spark, sample, "labels"), "doc_id")
    confusion_matrix = made_up.collect_row_counts(labeled_scores, "toxic", "predicted")
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]


def test_each_pipeline_stage_produces_expected_documents(spark):
    base_text = made_up.generate_text(70, 200)
    rows = [
        (20, base_text, "a"),
        (21, base_text.upper().replace("É", "é"), "b"),
        *made_up.make_edge_case_rows(),
    ]
    rows += [
        (22, made_up.mutate_text(base_text, 1, 2), "a"),
        (23, made_up.mutate_text(base_text, 2, 30), "a"),
    ]
    docs = made_up.table(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(corpus.store(stage(spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in result.collect()) for result in results[:-1]
    )
    assert set(raw) - set(filtered) == {6, 7, 8, 9, 10, 11, 14, 15, 16, 100}
    assert filtered - exact_deduped == Counter([1, 2, 2, None, 20])
    assert exact_deduped - near_deduped == Counter([5, 22, 2**62 + 1])
    assert (
        set(mixed) <= set(near_deduped)
        and mixed <= near_deduped + near_deduped
        and mixed.total() > near_deduped.total()
    )
    assert (
        Counter(row.doc_id for row in results[-1].filter("start = 0").collect())
        == mixed
    )
    assert results[-2].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()


def test_packed_sequences_preserve_stored_mix_order(spark):
    ordered = spark.range(0, 40, 1, 4).selectExpr(
        "id AS doc_id", "repeat('a ', 3000 + id) AS text"
    )
    for docs in (ordered, corpus.store(ordered.withColumn("_metadata", F.lit(0)))):
        segments = corpus_pipeline.pack_sequences(spark, docs, "").filter("start = 0")
        assert [row.doc_id for row in segments.orderBy("sequence_id").collect()] == [
            *range(40)
        ]


def test_pipeline_runs_on_empty_table(spark, tmp_path):
    made_up.table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_curriculum_mix_reports_steps_in_training_order(spark, tmp_path):
    rows = made_up.make_edge_case_rows() + [
        (n, made_up.generate_text(n, n % 40), f"s{n % 4}") for n in range(200)
    ]
    made_up.table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = queries.curriculum_mix(session, str(tmp_path)).collect()
    assert Counter(doc.doc_id for doc in docs) == Counter(row[0] for row in rows)
    assert all(doc.taken == doc.size * len(doc.steps) for doc in docs)
    step_positions = sorted(
        pair for doc in docs for pair in zip(doc.steps, doc.positions, strict=True)
    )
    steps, positions = map(list, zip(*step_positions))
    assert steps == [*range(len(step_positions))] and positions == sorted(positions)
