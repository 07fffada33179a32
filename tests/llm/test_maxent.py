import pickle
from unittest import mock

import numpy as np
import pytest

from closecast.llm import batches, maxent
from closecast.llm.maxent import Lexicon, Predictor, ModelShape


def test_learn_matches_reference_gradient_updates():
    shape, lr = ModelShape(width=4, row_bits=8), 0.2
    outputs = np.random.default_rng(0).integers(50, size=3000)
    bounds = np.array([0, 1000, 3000])
    optimized, reference = (
        Predictor.untrained(shape, np.arange(1.0, 51)) for _ in range(2)
    )
    optimized.learn(outputs, bounds, np.zeros(256, np.float32), lr)

    update_counts = np.zeros(256)
    for _, rows, exp_logits, totals, targets in reference._softmaxes(outputs, bounds):
        grad = np.eye(4)[targets % 4] - exp_logits / totals[:, None]
        for row_ids in rows:
            update_counts += np.bincount(row_ids, minlength=256)
            np.add.at(
                reference.weights,
                row_ids,
                grad * (lr / (1 + lr * update_counts[row_ids] / 8))[:, None],
            )
    np.testing.assert_allclose(optimized.weights, reference.weights, atol=1e-4)


def test_weights_are_cache_line_aligned_after_pickling_or_copying():
    predictor = Predictor.untrained(ModelShape(), np.arange(1.0, 51))
    predictor.weights[::7] = 0.5
    for copy in pickle.loads(pickle.dumps(predictor)), predictor.working_copy():
        assert copy.weights.ctypes.data % 128 == 0
        assert not np.shares_memory(copy.weights, predictor.weights)
        np.testing.assert_array_equal(copy.weights, predictor.weights)


def test_upper_level_classes_are_cached_across_texts():
    predictor = Predictor.untrained(ModelShape(), np.arange(1.0, 3001))
    bounds = np.array([0, 1000])
    predictor.log_probabilities(np.arange(1000), bounds)
    with mock.patch.object(Lexicon, "_split", side_effect=AssertionError):
        log_probs = predictor.log_probabilities(np.arange(2000, 3000), bounds)
    np.testing.assert_allclose(
        np.exp(log_probs), np.arange(2001, 3001) / (1500 * 3001), rtol=1e-5
    )


def test_class_cache_size_does_not_affect_probabilities(monkeypatch):
    outputs = np.random.default_rng(0).integers(500, size=3000)
    bounds = np.array([0, 1, 3, 3000])
    log_probs = []
    for cache_size in 1, 16, 1000:
        monkeypatch.setattr(maxent, "_KEPT_CLASSES", cache_size)
        predictor = Predictor.untrained(
            ModelShape(width=4, row_bits=8), np.arange(1.0, 501)
        )
        predictor.learn(outputs, bounds, np.zeros(256, np.float32), 0.2)
        log_probs.append(predictor.log_probabilities(outputs, bounds).tolist())
    assert log_probs[0] == log_probs[1] == log_probs[2]


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [5, 3, 5, 0, 3],
        [2**63 - 1, -(2**63), -1, 0, -1],
        [2**62 + 1, 2**62, 2**62 + 1],
    ],
    ids=str,
)
def test_factorize_sorted_orders_values_even_if_only_low_bits_differ(values):
    uniques, codes = batches.factorize_sorted(np.array(values, np.int64))
    assert uniques.tolist() == sorted(set(values))
    assert uniques[codes].tolist() == values
