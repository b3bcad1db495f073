"""The current panel's winner rule and the order of revisions, on made-up lines."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from granary.layout import COMMODITIES
from granary.operators.panel import (
    cumulative_imports,
    current_panel,
    import_changes,
    revision_history,
    stock_changes_by_calendar_year,
    stock_moving_average,
    year_gaps,
)
from tests.conftest import lines_frame, wide_line


def line(country, year, wheat_imports):
    return wide_line(country, str(year), {2: str(wheat_imports)})


def frames(spark):
    # Same arrival time for b.csv and c.csv: the greater file name wins, then the greater line number.
    a = lines_frame(spark, [line("Chad", 2020, 1), line(" Chad", 2021, 5)], file_name="a.csv", header="h")
    b = lines_frame(spark, [line("Chad", 2020, 2), line("Chad", 2020, 3)], file_name="b.csv", start_id=10, header="h")
    c = lines_frame(spark, [line("Chad", 2020, 4)], file_name="c.csv", start_id=20, header="h")
    a = a.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 1 DAY"))
    return a.unionByName(b).unionByName(c)


def test_latest_record_wins_with_file_and_line_tie_breaks(spark):
    panel = {(r["country"], r["year"]): r for r in current_panel(frames(spark)).collect()}
    assert panel[("Chad", 2020)]["wheat_imports"] == 4 and panel[("Chad", 2020)]["line_id"] == 21
    # The padded name is trimmed, so it joins the same area.
    assert panel[("Chad", 2021)]["wheat_imports"] == 5
    assert len(panel) == 2


def test_revisions_follow_arrival_then_file_then_line(spark):
    got = [(r["old_value"], r["new_value"]) for r in revision_history(frames(spark)).filter("measure = 'wheat_imports'")
           .orderBy("new_line_id").collect()]
    assert got == [(1, 2), (2, 3), (3, 4)]


def test_far_off_years(spark):
    rows = spark.createDataFrame([("Chad", 2000), ("Chad", 2003), ("Peru", 2000), ("Peru", 20240101)], "country string, year int")
    assert year_gaps(rows.where("country = 'Chad'")).first()["missing"] == [2001, 2002]
    with pytest.raises(PySparkException, match="too far apart"):
        year_gaps(rows).collect()


def test_changes_over_gaps_worked_by_hand(spark):
    rows = [("Chad", 2000, 10), ("Chad", 2001, 13), ("Chad", 2004, 9), ("Chad", 2005, None), ("Peru", 2001, 1)]
    made = spark.createDataFrame(rows, "country string, year int, n bigint").select(
        "country", "year", *[F.col("n").alias(f"{c}_{kind}") for c in COMMODITIES for kind in ("imports", "stocks")]
    )

    def wheat(result, *columns):
        return [tuple(r[c] for c in columns) for r in result.where("country = 'Chad'").orderBy("year").collect()]

    assert wheat(import_changes(made), "prev_year", "wheat_change") == [(None, None), (2000, 3), (2001, -4), (2004, None)]
    assert wheat(stock_changes_by_calendar_year(made), "wheat_change") == [(None,), (3,), (None,), (None,)]
    assert wheat(cumulative_imports(made), "wheat_cum") == [(10,), (23,), (32,), (32,)]
    assert wheat(stock_moving_average(made), "wheat_avg") == [(10.0,), (11.5,), (32 / 3,), (11.0,)]
