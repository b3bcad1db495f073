"""Names with typing errors against all pairs."""

import random

from granary.operators.spelling import fuzzy_area_matches


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_equals_all_pairs(spark):
    # Made-up names over few letters, so that many are near each other.
    rng = random.Random(5)
    names = ["".join(rng.choices("abé ", k=rng.randrange(9))) for _ in range(60)] + ["Côte d'Or", "Perú", "Perú", "x" * 40]
    areas = [(i, name, rng.choice([None, [], ["".join(rng.choices("abé ", k=5)), None]])) for i, name in enumerate(names)]
    spellings = ["".join(rng.choices("ABÉ ", k=rng.randrange(9))) for _ in range(60)] + ["cote d'or", " PERU ", "x" * 38, "x" * 43, None, "", "Perú", "Perú"]
    found = fuzzy_area_matches(spark.createDataFrame([(s,) for s in spellings], "spelling string"), spark.createDataFrame(areas, "area_id bigint, name string, aliases array<string>"))
    strip = "".join(map(chr, range(33))) + " "
    expected = {}
    for spelling in {s.strip(strip).lower() for s in spellings if s is not None}:
        for own, name, aliases in areas:
            edits = min(distance(spelling, n.strip(strip).lower()) for n in [name, *(aliases or [])] if n is not None)
            if edits <= 2:
                expected[spelling, own] = edits
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.spelling, r.area_id): r.edits for r in rows} == expected
    assert {r.edits for r in rows if r.spelling == "peru"} >= {1}


def test_keys_are_not_broadcast(spark):
    # A hundred made-up names fit a broadcast, but each has hundreds of keys, which grow past it.
    areas = spark.createDataFrame([(i, f"Made-up District {i:06d}", None) for i in range(100)], "area_id bigint, name string, aliases array<string>")
    found = fuzzy_area_matches(areas.selectExpr("name as spelling"), areas)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Join [_key" in line and "SortMergeJoin" in line]
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin [_key" in line]
