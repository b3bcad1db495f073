"""Import estimates: better than an area's usual imports, and blind to the answer."""

from pyspark.sql import functions as F

from granary.operators.estimates import estimate_errors, estimate_imports, missing_import_estimates
from granary.plans.jobs import run_import_estimates
from granary.sources.tables import read_sheet_lines

SCHEMA = "country string, year int, commodity string, imports bigint, production bigint, exports bigint, domestic_use bigint, stocks bigint"


def made_up_accounts(changed: int | None = None):
    """Balances where imports are use plus exports less production; some figures are missing."""
    rows = []
    for area in range(6):
        for year in range(1990, 2010):
            production, exports, use = 1000 * (area + 1) + 37 * (year % 7), 100 + year % 5 * area, 1500 * (area + 1) + 11 * (year % 11)
            imports = use + exports - production
            if (area, year) == (2, 2001) and changed is not None:
                imports = changed
            gap = (area + year) % 5
            rows.append((f"area {area}", year, "wheat", None if gap == 0 else imports, production, None if gap == 1 else exports, None if gap == 2 else use, None))
    return rows


def test_estimates_follow_the_balance_where_it_is_known(spark):
    got = estimate_imports(spark.createDataFrame(made_up_accounts(), SCHEMA)).collect()
    truth = {(r[0], r[1]): r[6] + r[5] - r[4] for r in made_up_accounts() if r[5] is not None and r[6] is not None}
    assert len(got) == 120
    assert all(abs(r.estimate - truth[r.country, r.year]) < 0.01 * truth[r.country, r.year] for r in got if (r.country, r.year) in truth)


def test_an_estimate_does_not_know_its_own_answer(spark):
    def own(changed):
        found = estimate_imports(spark.createDataFrame(made_up_accounts(changed), SCHEMA))
        return found.filter("country = 'area 2' AND year = 2001").first()

    before, after = own(None), own(9_000_000)
    assert after.imports == 9_000_000 and abs(after.estimate - before.estimate) < 1e-6 * before.estimate


def test_nothing_to_learn_from(spark):
    rows = [("a", 2000, "wheat", None, None, None, None, None), ("a", 2001, "maize", None, 5, None, None, None)]
    assert [r.estimate for r in estimate_imports(spark.createDataFrame(rows, SCHEMA)).collect()] == [0.0, 0.0]
    assert estimate_imports(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = estimate_imports(spark.createDataFrame([("a", 2000, "wheat", 7, 1, 1, 7, 0)], SCHEMA)).first()
    assert alone.imports == 7 and alone.estimate == 0.0


def test_estimates_beat_the_mean_of_other_years(spark, data_root, tmp_out):
    lines = read_sheet_lines(spark, str(data_root / "sf0.01"))
    report = run_import_estimates(lines, f"{tmp_out}/estimates")
    assert len(report["errors"]) == 4 and report["lines_read"] == lines.count()
    assert all(e["estimate_error"] < 0.5 * e["mean_error"] for e in report["errors"])
    stored = spark.read.parquet(f"{tmp_out}/estimates")
    assert stored.filter("estimate IS NULL OR isnan(estimate) OR estimate < 0").isEmpty()


def test_estimates_on_odd_lines(spark, data_root):
    found = missing_import_estimates(read_sheet_lines(spark, str(data_root / "odd")))
    errors = estimate_errors(found).agg(F.sum("estimate_error").alias("own"), F.sum("mean_error").alias("mean")).first()
    assert errors.own < errors.mean
