"""Level shifts against every way to cut a short series."""

import itertools
import math
import random

from granary.layout import MEASURES
from granary.operators.breaks import cut_series, series_breaks


def cost(values, starts):
    mean = sum(values) / len(values)
    total = 3 * math.log(len(values)) * sum((v - mean) ** 2 for v in values) / len(values) * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(values)]):
        own = sum(values[a:b]) / (b - a)
        total += sum((v - own) ** 2 for v in values[a:b])
    return total


def test_equals_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(1, 11)
        values = [rng.choice([0, 900]) + rng.randrange(0, 60, 20) for _ in range(n)]
        ways = [[0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        least = min(cost(values, w) for w in ways)
        expected = min((w for w in ways if cost(values, w) <= least * (1 + 1e-9)), key=lambda w: (len(w), w))
        assert cut_series(values) == expected


def test_constant_and_large_values_stay_whole():
    assert cut_series([2**62 + 1] * 50) == [0]
    assert cut_series([2**62] * 20 + [2**62 + 5] * 20) == [0, 20]


def test_runs_hold_each_record_once(spark):
    rows = [("A", y, *([None, 10 if y < 2010 else 500] + [None] * 6)) for y in range(2020, 1990, -1) if y != 2000]
    rows.append(("", 2000, *([None] * 7 + [-4])))
    panel = spark.createDataFrame(rows, "country string, year int, " + ", ".join(f"{m} bigint" for m in MEASURES))
    got = sorted(tuple(r) for r in series_breaks(panel).collect())
    assert got == [
        ("", "sunflower_oil", 2000, 2000, 1, -4.0, None),
        ("A", "wheat", 1991, 2009, 18, 10.0, None),
        ("A", "wheat", 2010, 2020, 11, 500.0, 490.0),
    ]
