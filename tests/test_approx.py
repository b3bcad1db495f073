"""Approximate queries within their stated error against exact counts."""

import numpy as np
import pytest

from granary import queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_distinct_estimates_within_five_percent(spark, folder):
    exact = {r["position"]: r["n_distinct"] for r in q.field_profile(spark, folder).collect()}
    est = {r["position"]: r["n_distinct_est"] for r in q.approx_distinct_fields_by_position(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[p] - exact[p]) / exact[p] for p in exact]
    assert sum(e > 0.05 for e in errors) <= 0.02 * len(errors)
    assert max(errors) <= 0.10


def test_frequent_fields_bounds(spark, folder):
    counts = {r["token"]: r["n"] for r in q.field_frequency(spark, folder).collect()}
    total = sum(counts.values())
    got = {r["token"]: r["n_est"] for r in q.approx_frequent_fields(spark, folder).collect()}
    must = {t for t, n in counts.items() if n >= total / 1000}
    assert must <= set(got)
    assert all(counts[t] >= total / 2000 for t in got)
    assert all(abs(got[t] - counts[t]) <= total / 20000 for t in got)


def test_import_quantiles_rank_error(spark, folder):
    rows = q.import_rows(spark, folder).collect()
    for r in q.approx_import_quantiles(spark, folder).collect():
        values = np.array([x[r["commodity"]] for x in rows])
        le = (values <= r["value"]).mean()
        lt = (values < r["value"]).mean()
        assert lt - 0.01 <= r["q"] <= le + 0.01
        assert r["value"] in set(values.tolist())
