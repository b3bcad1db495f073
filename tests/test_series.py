"""The skew-safe ordered pairing against a brute-force walk."""

import random

from granary.operators.series import previous_in_order


def brute_force(rows, group, order, carry):
    def key(r):
        return tuple((v is not None, v) for v in (r[c] for c in order))

    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(tuple(r[g] for g in group), []).append(r)
    for members in by_group.values():
        members.sort(key=key)
        prev = None
        for r in members:
            out[r["id"]] = (prev is not None, *[(prev[c] if prev else None) for c in carry])
            prev = r
    return out


def test_range_plan_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        # One group holds most rows; values repeat and include nulls.
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None, "c"])
        rows.append({"id": i, "g": g, "y": rnd.randint(1990, 1995), "v": rnd.choice([None, 1, 2, 3, 2**40])})
    df = spark.createDataFrame(rows, "id bigint, g string, y int, v bigint")
    want = brute_force(rows, ["g"], ["y", "v", "id"], ["y", "v"])
    for method, parts in [("range", 13), ("range", 1), ("window", None)]:
        got = previous_in_order(df, ["g"], ["y", "v", "id"], ["y", "v"], method=method, num_partitions=parts)
        result = {r["id"]: (r["_has_prev"], r["prev_y"], r["prev_v"]) for r in got.collect()}
        assert result == want, method


def test_range_plan_on_empty_input(spark):
    df = spark.createDataFrame([], "id bigint, g string, y int")
    assert previous_in_order(df, ["g"], ["y", "id"], ["y"], num_partitions=4).collect() == []


def test_one_hot_series_is_spread_over_many_tasks(spark):
    from pyspark.sql import functions as F

    from granary.operators.series import stage_ordered

    # A single series holding every row: the range plan must still use many tasks.
    df = spark.range(20000).select(F.lit("China").alias("g"), (F.col("id") % 66).cast("int").alias("y"), F.col("id"))
    staged = stage_ordered(df, ["g"], ["y", "id"], ["y"], num_partitions=8)
    per_task = [r["n"] for r in staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(per_task) >= 6 and max(per_task) < 20000 / 3
    assert staged.filter("_first").count() == len(per_task) == staged.filter("_tail").count()


def test_pairing_carries_across_arrow_batches(spark):
    rnd = random.Random(11)
    rows = [{"id": i, "g": rnd.choice(["a", "b", None]), "y": rnd.randint(0, 9), "v": rnd.choice([None, 5, 7])}
            for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, g string, y int, v bigint")
    want = brute_force(rows, ["g"], ["y", "v", "id"], ["y", "v"])
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = previous_in_order(df, ["g"], ["y", "v", "id"], ["y", "v"], num_partitions=3)
        result = {r["id"]: (r["_has_prev"], r["prev_y"], r["prev_v"]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert result == want
