import math
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm.toxicity import (
    DECAY,
    END,
    REMEMBERED,
    SPAN,
    START,
    SYMBOLS,
    ToxicityModel,
    code_matrix,
    features,
    fragment,
    independent_words,
    learn_toxicity,
    toxicity_score,
)


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up words; three of them stand for insults.
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("aeioubcdfglmnrst", k=rng.randint(2, 9))) for _ in range(800)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.randint(5, 80))
        if i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(["zorgwit", "klumpex", "vrixdolt"])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_accuracy_and_disguised_insults(spark, corpus):
    known = F.col("doc_id") % 5 != 0
    model = learn_toxicity(corpus.drop("toxic"), corpus.where(known).select("doc_id", "toxic"))
    held = corpus.where(~known).select("toxic", toxicity_score(model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) >= 0.97 * len(held)
    scores = model.scores(["you zorgwit", "you ZORG-WIT!", "you z o r g w i t", "you zorrgwit", "you are right", "", "a b c d"])
    assert (scores[:4] > 0.5).all() and (scores[4:] < 0.5).all()
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "x" * 200_000)], "doc_id bigint, text string")
    assert all(0 <= r[0] < 0.5 for r in odd.select(toxicity_score(model)).collect())


@pytest.mark.parametrize("clean_labels", [150, 75])
def test_half_or_two_thirds_of_the_labels_toxic(corpus, clean_labels):
    toxic = corpus.where("toxic = 1")
    labels = toxic.union(corpus.where("toxic = 0").orderBy("doc_id").limit(clean_labels)).select("doc_id", "toxic")
    model = learn_toxicity(corpus.drop("toxic"), labels)
    seen = corpus.select("toxic", toxicity_score(model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in seen) >= 0.95 * len(seen)


def test_labels_of_one_kind_or_none(corpus):
    for labels in (corpus.where("toxic = 0"), corpus.limit(0)):
        model = learn_toxicity(corpus.drop("toxic"), labels.select("doc_id", "toxic"))
        scores = model.scores(["zorgwit", ""])
        assert scores[0] == scores[1] <= 0.5


def test_words_that_only_keep_company_are_left_out():
    places = {"insult": range(60), "other": range(30, 70), "copied": range(20), "rare": (1, 2)}
    words, where = zip(*((w, p) for w in places for p in places[w]))
    assert independent_words(np.array(words), np.array(where), 200) == ["insult", "other", "rare"]
    assert independent_words(np.array([]), np.array([]), 200) == []


def test_kernel_equals_a_plain_count_of_subsequences():
    def plain(text: str) -> Counter:
        marked, found = START + text + END, Counter()
        for places in combinations(range(len(marked)), 3):
            if places[-1] - places[0] < SPAN:
                found["".join(marked[p] for p in places)] += DECAY ** (places[-1] - places[0] + 1)
        return found

    def similarity(a: Counter, b: Counter) -> float:
        return sum(a[x] * b[x] for x in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    words = ["banana", "bandana", "abacus", "cab", "nana"]
    vectors = features(code_matrix(map(fragment, words)))
    expected = [[similarity(plain(a), plain(b)) for b in words] for a in words]
    assert np.allclose(vectors @ vectors.T, expected, atol=1e-5)


def test_long_texts_take_little_memory():
    model = ToxicityModel(np.ones(SYMBOLS**3, np.float32), 1.0)
    tracemalloc.start()
    scores = model.scores(["abcde" * 600_000, " ".join(map(str, range(200_000)))])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (scores > 0.5).all()
    assert peak < 150e6 and model.known_size <= REMEMBERED
