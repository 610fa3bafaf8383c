"""Toxicity on texts made up for these tests, scored on texts that the models haven't seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from layercake.llm.toxicity import ToxicityModel, _fit_weights, fit, kneser_ney, score


def made_texts(n, seed):
    rnd = random.Random(seed)
    plain = [a + b for a in ("ban", "lor", "mit", "sel", "tru") for b in ("a", "en", "ir", "os", "ung")]
    for i in range(n):
        toxic = i % 4 == 0
        words = [rnd.choice(plain) for _ in range(rnd.choice([5, 40, 800]))]
        for _ in range(toxic * max(1, len(words) // 60)):
            words.insert(rnd.randrange(len(words)), "grokz" + rnd.choice(["a", "en", "ir", "os", "ung", "el", "i"]))
        yield i, " ".join(words), int(toxic)


def test_held_out_accuracy_and_odd_rows(spark):
    train = [*made_texts(600, 1), (9001, None, 0), (9002, "", 0), (9003, "banen", None), (9004, "banen", 7)]
    model = fit(spark.createDataFrame(train, "doc_id long, text string, toxic int"))
    rows = [*made_texts(200, 2), (9001, None, 0), (9002, "", 0), (9003, " \\n?!", 0)]
    got = score(spark.createDataFrame(rows, "doc_id long, text string, toxicity int"), model).collect()
    assert len(got) == len(rows) and all(0 <= r.toxicity <= 1 for r in got)
    truth = {i: t for i, _, t in rows}
    assert sum((r.toxicity >= 0.7) == truth[r.doc_id] for r in got) >= 0.97 * len(got)


def test_probabilities_of_a_context_sum_to_one():
    """With every byte seen after a context, a level's log ratios weigh the classes' probabilities."""
    grams = np.array(sorted(int.from_bytes(bytes([0, 0, 0, 97, b, c]), "big") for b in (97, 98) for c in (97, 98, 99)), np.int64)
    levels = kneser_ney(grams, np.array([[5, 1, 0, 2, 2, 2], [5, 1, 0, 2, 2, 2]]))
    assert all(np.allclose(x.ratios, 0) and np.allclose(x.backoffs, 0) for x in levels)
    levels = kneser_ney(grams, np.array([[9, 1, 1, 1, 1, 1], [1, 1, 9, 1, 1, 1]]))
    assert levels[0].ratios[0] > 0 > levels[0].ratios[2]


def test_no_labels(spark):
    model = fit(spark.createDataFrame([], "text string, toxic int"))
    assert np.allclose(model.scores(pa.array(["a b", None])), 0.5)


def test_every_text_of_a_large_group_counts():
    weights = _fit_weights(np.ones((2, 1)), np.array([1.0, 0.0]), np.array([9e6, 1e6]))
    assert np.allclose(weights, np.log(9), atol=1e-4)


def test_equal_texts_score_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(ToxicityModel, "word_scores", lambda self, found: np.full(len(found.hashes), -1.0))
    found = ToxicityModel([], np.zeros(3)).features(pa.array(["one two", "", "one two"]))
    assert found[0, 0] < 0 and found[0].tolist() == found[2].tolist()
