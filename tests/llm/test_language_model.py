import math
import random
from collections import Counter

import numpy as np
import pytest

from closecast.llm import language_model
from closecast.llm.maxent import Predictor, ModelShape
from tests.llm import made_up

SMALL_SHAPE = ModelShape(width=8, row_bits=12)
VOCABULARY = sorted(set(made_up.words(made_up.lower(made_up.generate_text(0, 40)))))


def tokenize(text):
    return [*made_up.words(made_up.lower(text)), None]


def generate_patterned_text(seed):
    """Generate words where each is usually determined by the word two positions earlier."""
    rng = random.Random(seed)
    indices = [seed % 7, seed % 11]
    for _ in range(200):
        next_index = (3 * indices[-2] + 1) % len(VOCABULARY)
        indices.append(
            next_index if rng.random() < 0.8 else rng.randrange(len(VOCABULARY))
        )
    return [VOCABULARY[index] for index in indices]


def test_counts_and_base_scores_are_exact_for_edge_cases(spark):
    rows = made_up.make_edge_case_rows()
    train_rows = rows[3:-1]
    model = language_model.train(made_up.table(spark, train_rows), SMALL_SHAPE, steps=1)
    counts = Counter(token for _, text, _ in train_rows for token in tokenize(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    total_mass = counts.total() + 0.1 * (len(counts) + 1)
    assert model.lexicon.masses.sum() == pytest.approx(total_mass)

    def expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / total_mass) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        )

    scores = language_model.score(made_up.table(spark, rows), model).collect()
    actual = Counter(
        (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scores
    )
    assert actual == Counter(expected_row(doc_id, text) for doc_id, text, _ in rows)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark):
    train_rows = [(n, " ".join(generate_patterned_text(n)), "s") for n in range(400)]
    model = language_model.train(made_up.table(spark, train_rows), SMALL_SHAPE)
    words = generate_patterned_text(1000)
    shuffled_words = random.Random(0).sample(words, len(words))
    rows = [(1, " ".join(words), "s"), (2, " ".join(shuffled_words), "s")]
    original, shuffled = sorted(
        language_model.score(made_up.table(spark, rows), model).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.6 * original.base_score
        and shuffled.score < shuffled.base_score
    )


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    predictor = Predictor.untrained(SMALL_SHAPE, rng.random(64) + 0.01)
    predictor.weights[:] = rng.standard_normal(predictor.weights.shape)
    texts = np.array([[5, 17, 40, output] for output in range(64)])
    log_probs = predictor.log_probabilities(
        texts.ravel(), np.arange(0, texts.size + 1, 4)
    )
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)
    assert log_probs[::4] == pytest.approx(log_probs[0])


def test_rare_words_with_shared_prefix_are_distinct_as_context_and_target(spark):
    common = " ".join(f"{n}th" for n in range(600))
    texts = [common] * 40 + ["0th zebra 1th", "2th zenith 3th"] * 30
    model = language_model.train(
        made_up.table(spark, [(*row, "s") for row in enumerate(texts)])
    )
    probes = ["0th zebra new", "0th zenith new", "new zebra 1th", "new zenith 1th"]
    docs = made_up.table(spark, [(*row, "s") for row in enumerate(probes)])
    scores = sorted(language_model.score(docs, model).collect())
    for seen, swapped in (scores[:2], scores[2:]):
        assert seen.base_score == pytest.approx(swapped.base_score)
        assert seen.score > swapped.score + 0.1


def test_each_vocabulary_token_has_a_unique_output_id(spark):
    model = language_model.train(
        made_up.table(spark, made_up.make_edge_case_rows()), SMALL_SHAPE, steps=1
    )
    counts = model.counts.orderBy("output").toArrow()
    assert counts["output"].to_pylist() == [*range(model.distinct_tokens)]
    masses = model.lexicon.masses_of(counts["output"].to_numpy())
    assert masses == pytest.approx(counts["count"].to_numpy() + 0.1)


def test_hierarchical_softmax_initializes_from_counts_and_stays_normalized():
    sizes = np.array([3, 900, 1, 2000, 1])
    token_masses = np.array([50, 2, 9000, 1, 1e5])
    predictor = Predictor.untrained(SMALL_SHAPE, sizes * token_masses, sizes)
    texts = np.array([[5, 1700, output] for output in range(sizes.sum())]).ravel()

    def predict_probs():
        return np.exp(
            predictor.log_probabilities(texts, np.arange(0, len(texts) + 1, 3))[2::3]
        )

    assert predict_probs() == pytest.approx(
        np.repeat(token_masses, sizes) / (sizes @ token_masses), rel=1e-4
    )
    predictor.weights[:] = np.random.default_rng(0).standard_normal(
        predictor.weights.shape
    )
    assert predict_probs().sum() == pytest.approx(1, abs=1e-5)


def test_empty_tables(spark):
    model = language_model.train(made_up.table(spark, []), SMALL_SHAPE, steps=1)
    assert not language_model.score(made_up.table(spark, []), model).collect()
    (row,) = language_model.score(
        made_up.table(spark, [(1, None, "s")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (1, 0, 0, 0)
