"""Laws the results must keep, on the sample tables, and independence from the partition count."""

import pytest
from pyspark.sql import functions as F

from granary import queries as q
from granary.functions.fields import split_fields
from granary.sources.tables import read_sheet_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_token_counts_add_up_to_the_fields(spark, folder):
    lines = read_sheet_lines(spark, folder).filter("line_no <> 0")
    n_fields = lines.select(F.sum(F.size(split_fields("text")))).collect()[0][0]
    assert q.field_frequency(spark, folder).agg(F.sum("n")).collect()[0][0] == n_fields
    by_pos = q.field_frequency_by_position(spark, folder).groupBy("token").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, by_pos.collect())) == sorted(map(tuple, q.field_frequency(spark, folder).collect()))


def test_histogram_covers_every_line(spark, folder):
    total = read_sheet_lines(spark, folder).count()
    assert q.field_count_histogram(spark, folder).agg(F.sum("n_lines")).collect()[0][0] == total


def test_totals_by_source_add_up_to_totals(spark, folder):
    summed = q.import_totals_by_source(spark, folder).groupBy("country").agg(
        *[F.sum(c).alias(c) for c in ["wheat", "maize", "barley", "sunflower_oil", "total"]]
    )
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, q.import_totals(spark, folder).collect()))


def test_series_nets_equal_summed_changes(spark, folder):
    sums = {
        r["country"]: tuple(r[1:])
        for r in q.stock_changes(spark, folder).groupBy("country").agg(
            *[F.sum(f"{c}_change") for c in ["wheat", "maize", "barley", "sunflower_oil"]]
        ).collect()
    }
    nets = {r["country"]: (r["wheat_net"], r["maize_net"], r["barley_net"], r["sunflower_oil_net"])
            for r in q.stock_change_summary(spark, folder).collect()}
    assert sums == nets


def test_year_gaps_law(spark, folder):
    for r in q.year_gaps(spark, folder).collect():
        assert r["n_years"] + len(r["missing"]) == r["last_year"] - r["first_year"] + 1


@pytest.mark.parametrize("query", [q.field_frequency, q.import_totals, q.stock_changes, q.revision_history,
                                   q.stock_changes_all_countries])
def test_results_do_not_depend_on_partition_count(spark, folder, query):
    results = []
    for parts in ["1", "7"]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted((tuple(r) for r in query(spark, folder).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_duplicate_lines_same_with_and_without_the_hash_prefilter(spark, folder):
    from granary.operators.quality import exact_duplicate_lines

    lines = read_sheet_lines(spark, folder)
    filtered = sorted(map(tuple, exact_duplicate_lines(lines).collect()))
    full = sorted(map(tuple, exact_duplicate_lines(lines.repartition(7)).collect()))
    assert filtered == full and len(full) > 0
