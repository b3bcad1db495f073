import random
import re
from collections import Counter

import pytest

from granary.llm.collocations import count_phrases, mine_collocations


def made_up_documents(n: int) -> list[tuple]:
    """Texts with common words, set phrases, punctuation of all kinds, copies and odd rows."""
    rng = random.Random(8)
    vocabulary = [*"abcdefgh", "É", "é", "New york CITY", "new york", "x y", "ab\x00", " "] + [f"w{i}" for i in range(200)]
    weights = [30] * 8 + [5] * 7 + [1] * 200
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, weights, k=rng.randrange(60))
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for w in words), rng.choice(["en", "en", "de", None]), "x"))
    return [*rows, *rows[: n // 4], (None, None, "en", "x"), (1, "", None, "x"), (2, "one", "fr", "x"), (3, "a a a a a a a a a a a a a", "fr", "x")]


def plain_counts(rows: list[tuple], longest: int) -> Counter:
    found = Counter()
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                found.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return found


def plain_collocations(counts: Counter, threshold: int, top: int) -> dict:
    ranked: dict[str, list] = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < threshold:
            continue
        around = [n for (other, longer), n in counts.items() if other == lang and len(longer) > len(words) and n >= threshold
                  and any(longer[i : i + len(words)] == words for i in range(len(longer)))]
        if any(100 * n >= 50 * a for n in around):
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    totals = Counter()
    for (lang, words), n in counts.items():
        totals[lang] += n * (len(words) == 1)
    return {
        (lang, rank): (phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize("places", [1 << 16, 1 << 5])
def test_equals_a_plain_count(spark, places, monkeypatch):
    monkeypatch.setattr("granary.llm.text_arrays.CHARS_AT_ONCE", 300)
    rows = made_up_documents(400)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, phrase string").repartition(4)
    found = mine_collocations(docs, top=60, places=places)
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect()} == plain_collocations(plain_counts(rows, 3), 10, 60)


def test_longer_phrases_and_late_starters(spark):
    # Each word becomes frequent in the last shards only.
    rows = [(i, "one two three four five" if i > 40 else "six", "en", "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, phrase string")
    got = {tuple(r.phrase.split(" ")): r.n for r in count_phrases(docs, 10, 4, shards=5, places=1 << 12)[0].collect()}
    assert got == {words: n for (_, words), n in plain_counts(rows, 4).items() if n >= 10}


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "doc_id bigint, text string, lang string"), places=1 << 10).count() == 0
