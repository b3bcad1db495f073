import random

import numpy as np

from granary.llm.decontamination import MAP_BITS, find_leaks, template_windows

ITEM = "A train leaves Berlin at 9 and travels 120 km to Prague in 3 hours . How many km per hour does the train to Prague travel on average today ?"


def leaks(spark, docs, items, **more):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, item string, share int")
    items = spark.createDataFrame(items, "item_id bigint, text string")
    return sorted((r.doc_id, r.item_id, r.same_values) for r in find_leaks(docs, items, **more).collect())


def test_finds_plain_and_reparameterised_items(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join("".join(rng.choices("aeioubcdfgl", k=6)) for _ in range(n))
    changed = ITEM.replace("Berlin", "Madrid").replace("Prague", "Lisbon").replace("120", "4,500.5").replace("km", "miles").replace("3", "7")
    mixed = changed.replace("to Lisbon in", "to Porto in").replace("many miles", "many feet").replace("on average", "on Monday")
    half = " ".join(ITEM.split()[:14])
    docs = [
        (1, filler(300) + " " + ITEM + " " + filler(200)), (2, f"{filler(9)}. {changed} {filler(9)}"), (3, f"{filler(9)} {mixed}"), (4, f"{half} {filler(30)}"),
        (5, filler(500)), (6, None), (7, ""), (8, ITEM.lower()), (1, None), (9, " ".join(f"{w} {filler(40)}" for w in ITEM.split())),
    ]
    got = leaks(spark, [(*d, "x", 1) for d in docs], [(10, ITEM), (11, "too short"), (12, None), (13, filler(40))])
    assert (1, 10, True) in got and (2, 10, False) in got
    assert {d for d, *_ in got} <= {1, 2, 8}


def test_names_that_begin_sentences_and_names_of_several_words(spark):
    item = "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?"
    town = "Anna drives from Paris to Rome. Paris is 1400 km away. How long does she drive from Paris at 100 km per hour?"
    docs = [item.replace("Tom", "Anna"), item.replace("Tom", "Mary Ann"), item.upper(), town.replace("Paris", "New York").replace("Anna", "Tom"), "Tom has a dog. Anna buys 5 more. How are you?"]
    got = leaks(spark, [(i, d, "x", 1) for i, d in enumerate(docs)], [(10, item), (11, town)])
    assert got == [(0, 10, False), (1, 10, False), (2, 10, True), (3, 11, False)]


def test_copy_after_a_similar_question(spark):
    item = "A hall has 7 rows and each of the rows has 7 seats , so how many people can sit down in the hall"
    similar = item.replace("7 rows", "9 rows").replace("7 seats", "4 seats")
    docs = [(1, f"{similar} ? {item} ?", "x", 1), (2, f"{item} ? {similar} ?", "x", 1), (3, f"{similar} ?", "x", 1)]
    assert leaks(spark, docs, [(10, item)])[:2] == [(1, 10, True), (2, 10, True)]


def test_empty_tables_and_repeated_rows(spark):
    doc = (1, "x " + ITEM, "x", 1)
    assert leaks(spark, [doc, doc, (None, ITEM, "x", 1)][:2], [(10, ITEM)]) == [(1, 10, True)]
    assert leaks(spark, [], [(10, ITEM)]) == leaks(spark, [doc], []) == []


def test_short_items_and_lists_of_numbers(spark):
    numbers = " ".join(map(str, range(20_000)))
    docs = [(1, "What is a quark?", "x", 1), (2, "What is a quark? Nobody asked.", "x", 1), (3, numbers, "x", 1), (4, "Add 1 2 3 4 5 6 7 8 9 10 please", "x", 1)]
    items = [(10, "what is a QUARK"), (11, "Sum 21 5 9 33 71 8 12 99 40 2 now"), (12, "100 101 102 103 104 105 106 107")]
    assert leaks(spark, docs, items) == [(1, 10, True), (3, 12, True)]
    windows = sum(len(found[0]) for _, found in template_windows([numbers], np.packbits(np.zeros(MAP_BITS, np.uint8))))
    assert windows == 0


def test_equals_a_plain_count_of_shared_windows(spark):
    # Made-up words without values; a document holds an item if it has four fifths of its windows.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    items = [(i, " ".join(word() for _ in range(25))) for i in range(12)]
    docs = []
    for i in range(120):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(25)] = word()
        docs.append((i, " ".join([*(word() for _ in range(rng.randrange(40))), *words, word()]), "x", 1))
    shingles = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    expected = {(d[0], item) for d in docs for item, text in items if len(shingles(d[1]) & shingles(text)) >= 0.8 * 21}
    assert {(d, i) for d, i, _ in leaks(spark, docs, items)} == expected and 20 < len(expected) < 120
