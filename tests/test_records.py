from granary.operators.records import (
    collect_sorted_series,
    count_records,
    observe_count,
    period_delta,
    project_by_position,
    project_keyed_record,
    sort_within_groups,
)
from tests.conftest import lines_frame


def test_project_by_position_lenient_and_strict(spark):
    lines = lines_frame(spark, ["a,b,c", "x", ",,"])
    got = [tuple(r) for r in project_by_position(lines, {"first": 0, "third": 2}).orderBy("line_id").collect()]
    assert got == [(1, "a", "c"), (2, "x", None), (3, None, None)]


def test_keyed_record_and_counts(spark):
    df = spark.createDataFrame([("China", 2020, 1, 2)], "country string, year int, a bigint, b bigint")
    nested = project_keyed_record(df, ["country", "year"], ["a", "b"], nest=True).collect()[0]
    assert nested["key"]["year"] == 2020 and nested["record"]["b"] == 2
    assert count_records(df).collect()[0]["n_records"] == 1
    observed, obs = observe_count(df)
    observed.collect()
    assert obs.get["n"] == 1


def test_period_delta_and_series(spark):
    df = spark.createDataFrame(
        [(1, "A", 2001, 5), (2, "A", 2000, 2), (3, "A", 2003, None), (4, "B", 2000, 7)],
        "id bigint, g string, year int, v bigint",
    )
    got = {r["id"]: r["v_change"] for r in period_delta(df, ["g"], ["year", "id"], ["v"]).collect()}
    assert got == {2: 0, 1: 3, 3: None, 4: 0}
    nulls = {r["id"]: r["v_change"] for r in period_delta(df, ["g"], ["year", "id"], ["v"], first="null").collect()}
    assert nulls[2] is None and nulls[4] is None
    series = {r["g"]: [s["year"] for s in r["series"]] for r in collect_sorted_series(df, ["g"], ["year"], ["v"]).collect()}
    assert series == {"A": [2000, 2001, 2003], "B": [2000]}
    clustered = sort_within_groups(df, ["g"], ["year"])
    parts = clustered.rdd.glom().collect()
    for part in parts:
        keys = [r["g"] for r in part]
        assert keys == sorted(keys)
