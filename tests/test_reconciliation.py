"""Adjusted balances against one dense system of equations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from granary.operators.reconciliation import ELEMENTS, FREE, area_accounts, largest_imbalance, reconcile
from granary.plans.jobs import run_balance_reconciliation
from granary.sources.tables import read_areas, read_sheet_lines

BALANCE = [*FREE.values(), -1]
ACCOUNTS = "country string, year int, commodity string, " + ", ".join(f"{e} bigint" for e in ELEMENTS)


def dense(figures: dict[int, list[int]], parents: dict[int, int | None]) -> dict[int, list[float]]:
    """The least-squares adjustment of one year and commodity, all at once."""
    own = sorted(figures)
    at = {a: i * 6 for i, a in enumerate(own)}
    x = np.array([v for a in own for v in figures[a]], float)
    weight = np.maximum(1, np.abs(x))
    laws = []
    for a in own:
        law = np.zeros(len(x))
        law[at[a] : at[a] + 6] = BALANCE
        laws.append(law)
        parts = [c for c in own if parents[c] == a]
        for e in range(6 if parts else 0):
            law = np.zeros(len(x))
            law[at[a] + e] = 1
            law[[at[c] + e for c in parts]] = -1
            laws.append(law)
    # With figures measured in units of their weight's root, this is a plain projection.
    root = np.sqrt(weight)
    change = np.linalg.lstsq(np.array(laws) * root, -np.array(laws) @ x, rcond=1e-11)[0] * root
    return {a: (x + change)[at[a] : at[a] + 6].tolist() for a in own}


def test_equals_one_dense_system(spark):
    rng = random.Random(8)
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 3, 8: 4, 9: 4, 10: None, 11: 99, 2**60 + 1: 4}
    areas = spark.createDataFrame([(a, f"n{a}", p) for a, p in parents.items()], "area_id bigint, name string, parent_id bigint")
    figures = defaultdict(dict)
    for year in (2000, 2001):
        for a in parents:
            if (year, a) != (2001, 2):  # its parts are then on their own
                figures[year][a] = [rng.choice([0, rng.randrange(-50, 50), rng.randrange(10**6)]) for _ in ELEMENTS]
    rows = [(f"n{a}", year, "wheat", *v) for year, found in figures.items() for a, v in found.items()]
    adjusted = reconcile(area_accounts(spark.createDataFrame(rows, ACCOUNTS), areas), areas)
    got = {(r.year, r.area_id, r.element): r.adjusted for r in adjusted.collect()}
    assert len(got) == adjusted.count() == 6 * len(rows)
    for year, found in figures.items():
        for a, values in dense(found, parents).items():
            assert [got[year, a, e] for e in ELEMENTS] == pytest.approx(values, abs=0.01, rel=1e-6)
    assert largest_imbalance(adjusted, areas) < 1e-4


def test_one_missing_figure_is_filled(spark):
    areas = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", None)], "area_id bigint, name string, parent_id bigint")
    rows = [
        ("a", 2000, "wheat", 10, None, 5, 3, 2, 11),
        ("a", 2001, "wheat", 10, 3, 5, 3, 2, None),
        ("a", 2002, "wheat", None, None, 5, 3, 2, 11),
        ("b", 2000, "wheat", 2**63 - 1, 0, 2**63 - 1, 0, 0, None),
        ("unknown", 2000, "wheat", 1, 1, 1, 1, 1, 1),
    ]
    found = area_accounts(spark.createDataFrame(rows, ACCOUNTS), areas)
    assert sorted((r.area_id, r.year, r.exports, r.domestic_use) for r in found.collect()) == [(1, 2000, 3, 11), (1, 2001, 3, 11), (2, 2000, 3, 11), (2, 2001, 3, 11)]
    assert all(r.adjusted == r.figure for r in reconcile(found, areas).collect())
    assert reconcile(found.limit(0), areas).isEmpty()


def test_areas_that_enclose_each_other_are_refused(spark):
    areas = spark.createDataFrame([(1, "a", 2), (2, "b", 1)], "area_id bigint, name string, parent_id bigint")
    with pytest.raises(ValueError, match="enclose"):
        reconcile(area_accounts(spark.createDataFrame([], ACCOUNTS), areas), areas)


def test_whole_delivery(spark, data_root, tmp_out):
    folder = str(data_root / "sf0.001")
    areas = read_areas(spark, folder)
    report = run_balance_reconciliation(read_sheet_lines(spark, folder), areas, f"{tmp_out}/balances")
    assert report["largest_imbalance"] < 0.01
    stored = spark.read.parquet(f"{tmp_out}/balances")
    year = stored.groupBy("year", "commodity").count().orderBy("count", ascending=False).first()
    rows = stored.filter(f"year = {year.year} AND commodity = '{year.commodity}'").collect()
    figures, adjusted = defaultdict(dict), defaultdict(dict)
    for r in rows:
        figures[r.area_id][r.element], adjusted[r.area_id][r.element] = r.figure, r.adjusted
    figures = {a: [f[e] for e in ELEMENTS] for a, f in figures.items()}
    best = dense(figures, {r.area_id: r.parent_id for r in areas.collect()})

    def cost(values):
        return sum((x - f) ** 2 / max(1, abs(f)) for a in figures for x, f in zip(values[a], figures[a]))

    assert cost({a: [v[e] for e in ELEMENTS] for a, v in adjusted.items()}) <= cost(best) * (1 + 1e-6)
