import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm.language import best_temperature, learn_languages, ngram_counts, predict_languages, softmax

# Made-up languages: each has syllables of its own beside common ones.
SYLLABLES = {"aa": "ka ko ti ru ne", "bb": "sch ung ein ti ne", "cc": "eau oux ré ka ne", "dd": "жа ло ти ру не"}


def sentence(rng: random.Random, lang: str) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(4, 60))).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang), lang, "x") for i in range(1200) for lang in [rng.choices(list(SYLLABLES), [20, 5, 5, 1])[0]]]
    return spark.createDataFrame([*rows, (9001, None, "aa", "x"), (9002, "ka ko", None, "x"), (9003, "12", "bb", "x")], "doc_id bigint, text string, lang string, score string")


def test_held_out_accuracy_and_chances(corpus):
    held_out = F.col("doc_id") % 4 == 0
    model = learn_languages(corpus.where(~held_out))
    assert model.languages == sorted(SYLLABLES) and (model.weights != 0).mean() < 0.05
    found = predict_languages(corpus.where(held_out), model).join(corpus.select("doc_id", "lang"), "doc_id").collect()
    right = [r.lang_pred == r.lang for r in found]
    assert np.mean(right) >= 0.98
    # Temperature: on average the model is as sure as it is right.
    assert abs(np.mean([r.score for r in found]) - np.mean(right)) < 0.05


def test_odd_rows(spark, corpus):
    model = learn_languages(corpus)
    long_text = "eauoux ré " * 400_000
    rows = [(1, None), (1, None), (None, ""), (2, "12 + 3 = 15!"), (3, long_text), (4, long_text), (5, "😀".encode("utf-16", "surrogatepass").decode("utf-16"))]
    found = predict_languages(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "und"), (1, "und"), (1, "und"), (2, "und"), (3, "cc"), (4, "cc"), (5, "und")]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = learn_languages(corpus.where("lang is null"))
    assert {(r.lang_pred, r.score) for r in predict_languages(corpus, nothing).collect()} == {("und", 0.0)}
    assert predict_languages(corpus.limit(0), model).count() == 0


def test_long_texts_have_the_same_features_in_parts(monkeypatch):
    text = "Some words, 12 more words; and the END of it. " * 40
    whole = ngram_counts(text)
    monkeypatch.setattr("granary.llm.text_arrays.CHARS_AT_ONCE", 70)
    assert all((a == b).all() for a, b in zip(whole, ngram_counts(text)))


def test_temperature_makes_chances_true():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5000, 3))
    languages = np.array([rng.choice(3, p=p) for p in softmax(scores)])
    assert 2.5 < best_temperature(scores * 3, languages) < 3.5
