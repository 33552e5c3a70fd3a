"""The parts of the language model: its probabilities, its gradients and how tasks share them."""

import numpy as np
import pytest

from tarmac.llm import maxent_lm as M

VOCABULARY = M.Vocabulary(np.array([0, 1, 2, 7, 10]), np.array([5.1, 3.1, 5, 12]))


def test_probabilities_of_all_words_sum_to_one():
    rng = np.random.default_rng(1)
    seen = rng.integers(0, 10, (3, 500))
    tried = np.array([[4] * 10, [7] * 10, range(10)])
    far, near, word = np.concatenate([seen, tried], axis=1)
    skip = rng.normal(size=1 << M.SKIP_BITS).astype(np.float32)
    found = M.log_probabilities(VOCABULARY, skip, far, near, word, np.repeat([1, 0], [500, 10]))[500:]
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-5)


def test_gradients_are_the_slope_of_the_log_probability():
    far, near, word = np.random.default_rng(2).integers(0, 10, (3, 300))
    skip = np.zeros(1 << M.SKIP_BITS, np.float32)
    gradient = M.skip_gradients(VOCABULARY, skip, far, word)[2]
    for slot in np.flatnonzero(gradient)[:12]:
        ends = []
        for move in (0.1, -0.1):
            moved = skip.copy()
            moved[slot] = move
            ends.append(M.log_probabilities(VOCABULARY, moved, far, near, word, np.zeros(300)).sum())
        assert (ends[0] - ends[1]) / 0.2 == pytest.approx(gradient[slot], abs=0.02)


def test_weights_do_not_depend_on_how_texts_are_dealt_to_tasks(spark):
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(1, 10, 30), M.END).astype(np.uint32) for _ in range(60)]
    rows = [(i, i % 5 != 0, bytearray(t.tobytes())) for i, t in enumerate(texts)]
    encoded = spark.createDataFrame(rows, "doc long, train boolean, ids binary").repartition(7)
    got = M._learn_skips(encoded, VOCABULARY, 1500)

    skip, before = np.zeros(1 << M.SKIP_BITS, np.float32), 0
    for turn in range(M.ROUNDS):
        word = np.concatenate([t for i, t in enumerate(texts) if i % 5 and i % M.ROUNDS == turn])
        n, expected, gradient = M.skip_gradients(VOCABULARY, skip, M._before(word)[0], word.astype(np.int64))
        skip = skip + M._step(n, expected, gradient, M.FAR_PRIOR + before)
        before = before + n
    assert np.abs(got).max() > 0.1
    np.testing.assert_allclose(got, skip, atol=1e-4)
