import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from granary.llm.filter_audit import TextTrie, failed_filters, filter_interactions, first_copies, with_adaptive_prefix

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def made_up_documents(n: int) -> list[tuple]:
    """Texts of few, repeated, capital and marked words, with many copies, long common starts and odd rows."""
    rng = random.Random(4)
    texts = []
    for _ in range(n):
        words = [rng.choice(["a", "bb", "Ccc", "DDD", "é", "e f"]) + str(rng.randrange(rng.choice([5, 400]))) for _ in range(rng.choice([3, 199, 200, 260]))]
        texts.append(rng.choice([" ", "\n\t", "\x0b"]).join(words) + rng.choice(["", "", " #1"]))
    texts += ["x y " * 5000 + end for end in ("", "a", "b", "ab")] + ["", None, " "]
    texts += rng.choices(texts, k=2 * n) + [texts[0]] * n
    return [(i * 7 % 10_007, t, rng.choice(["en", "de", None]), "x") for i, t in enumerate(texts)]


def expected_rows(docs: list[tuple], quality: dict, toxic: dict) -> dict:
    first: dict = {}
    for own, text, *_ in docs:
        first[text or ""] = min(own, first.get(text or "", own))
    fails = defaultdict(list)
    for own, text, part, *_ in docs:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        failing = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < own,
        }
        fails[part or ""].append((own, {x for x in failing if failing[x]}))
    out, shapley = {}, Counter()
    for part, rows in fails.items():
        for order in permutations("ABCDE"):
            for step, own in enumerate(order, 1):
                earlier = set(order[: step - 1])
                removed = [i for i, bad in rows if own in bad and not bad & earlier]
                shapley[part, own] += len(removed)
                out[part, "".join(order), step] = [
                    sum(not bad & (earlier | {own}) for _, bad in rows), len(removed), sum(own in bad and bool(bad & earlier) for _, bad in rows),
                    sum(bad == {own} for _, bad in rows), sum(quality.get(i) == 1 for i in removed), sum(toxic.get(i) == 1 for i in removed),
                ]
    return {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in out.items()}


@pytest.mark.parametrize("n", [0, 60])
def test_all_orders_equal_a_plain_count(spark, n):
    docs = made_up_documents(n) if n else []
    quality, toxic = {d[0]: d[0] % 3 for d in docs if d[0] % 4}, {d[0]: d[0] % 2 for d in docs if d[0] % 4}
    rows = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, fails string").repartition(5)
    marks = F.col("id") % 4 != 0
    found = filter_interactions(failed_filters(rows), "ABCDE", good=marks & (F.col("id") % 3 == 1), toxic=marks & (F.col("id") % 2 == 1))
    got = {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in found.collect()}
    assert got == expected_rows(docs, quality, toxic)


def test_trie_keeps_the_smallest_id_of_each_text():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(2000)]
    trie, smallest = TextTrie(), {}
    for i in rng.sample(range(2000), 2000):
        trie.insert(texts[i], (i,))
        smallest[texts[i]] = min(i, smallest.get(texts[i], i))
    assert sorted(trie.smallest()) == sorted((i,) for i in smallest.values())


def test_prefixes_grow_where_many_texts_begin_alike(spark):
    texts = [(i, i, "the same long beginning of very many texts " * 3 + str(i)) for i in range(500)] + [(1000 + i, i, f"{i} other") for i in range(500)]
    rows = spark.createDataFrame(texts, "id bigint, mark bigint, text string")
    prefixes = [r.n for r in with_adaptive_prefix(rows).groupBy("prefix").agg(F.sum(F.length("text")).alias("n")).collect()]
    assert max(prefixes) <= sum(prefixes) / 16
    assert first_copies(rows).count() == 1000


def test_repeated_and_null_ids(spark):
    rows = [(None, "t", "en"), (None, "u", "en"), (3, "t", "en"), (3, "t", "en"), (3, "u", "en"), (1, "u", "en"), (None, "v", "en")]
    judged = failed_filters(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), filters=lambda text: {"X": text == "v"})
    assert Counter(r.fails for r in judged.collect()) == {"": 3, "E": 3, "X": 1}
