"""The language field: forward-backward against all labellings, and accuracy on texts held out.

All texts are made up of invented words.
"""

from __future__ import annotations

import itertools
import random

import numpy as np

from meterspark.llm.language_field import STRETCH, fit_field, fitted_field, forward_backward, language_runs, predict_language

SYLLABLES = {"aa": ["tion", "the", "er", "ing", "st", "o"], "bb": ["heit", "sch", "er", "ung", "ö", "o"], "cc": ["ción", "que", "la", "os", "st", "o"]}


def _text(draw, lang, words):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3))) for _ in range(words))


def _labelled(n, seed):
    draw = random.Random(seed)
    return [(_text(draw, lang, draw.randint(5, 120)), lang) for lang in SYLLABLES for _ in range(n)]


def test_forward_backward_matches_all_labellings():
    rng = np.random.default_rng(5)
    scores, switch, first = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 4, 9])
    got, _ = forward_backward(scores, first, switch)
    for begin, end in ((0, 4), (4, 9)):
        want = np.zeros((end - begin, 3))
        for labels in itertools.product(range(3), repeat=end - begin):
            weight = np.exp(sum(scores[begin + i, k] for i, k in enumerate(labels)) + sum(switch[a, b] for a, b in zip(labels, labels[1:])))
            for i, k in enumerate(labels):
                want[i, k] += weight
        assert np.allclose(got[begin:end], want / want.sum(axis=1, keepdims=True))


def test_stretches_of_long_texts_are_joined():
    rng = np.random.default_rng(6)
    n = STRETCH * 5 + 7
    scores, switch = rng.normal(size=(n, 2)), np.array([[1.5, -1.0], [-0.5, 2.0]])
    forward, backward = np.zeros((n, 2)), np.ones((n, 2))
    for t in range(n):
        forward[t] = np.exp(scores[t]) * (forward[t - 1] @ np.exp(switch) if t else 1)
        forward[t] /= forward[t].sum()
    for t in range(n - 2, -1, -1):
        backward[t] = np.exp(switch) @ (np.exp(scores[t + 1]) * backward[t + 1])
        backward[t] /= backward[t].sum()
    want = forward * backward
    got, _ = forward_backward(scores, np.array([0, n]), switch)
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_languages_of_texts_held_out(spark):
    learnt = spark.createDataFrame(_labelled(60, 1) + [(None, "aa"), ("words", None), ("12 34", "dd")], "text string, lang string")
    field = fitted_field(learnt)
    assert field.languages == ["aa", "bb", "cc"]
    odd = [(None, None), ("", None), ("12 + 34 !", None), ("tioningthe " * 5000, "aa"), ("HEITSCHUNG", "bb")]
    rows = _labelled(40, 2) + odd + odd
    got = predict_language(spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, share int"), field).collect()
    assert all(0 <= r["score"] <= 1 and r["share"] == 1 for r in got)
    assert [r["lang_pred"] for r in got[-5:]] == ["und", "und", "und", "aa", "bb"] == [r["lang_pred"] for r in got[-10:-5]]
    assert np.mean([r["lang_pred"] == r["lang"] for r in got[:120]]) > 0.98


def test_runs_of_mixed_text(spark):
    field = fit_field(*map(list, zip(*_labelled(60, 3))))
    draw = random.Random(4)
    text = _text(draw, "aa", 12) + " " + _text(draw, "cc", 15)
    mixed, missing = language_runs(spark.createDataFrame([(text,), (None,)], "text string").coalesce(1), field).collect()
    assert [r["lang"] for r in mixed["runs"]] == ["aa", "cc"] and missing["runs"] == []
    assert abs(mixed["runs"][0]["words"] - 12) <= 2


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert fitted_field(empty) is None
    (row,) = predict_language(spark.createDataFrame([("some words",)], "text string"), None).collect()
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    assert predict_language(empty, fit_field(["a b c"], ["xx"])).count() == 0
