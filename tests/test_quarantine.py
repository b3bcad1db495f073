"""The typed load keeps every data line once, and known faults can be repaired later."""

import pytest

from granary.operators.stocks import stock_changes, traced_stock_changes
from granary.operators.wide import read_quarantine, read_typed_rows, recover_quarantined_lines, recover_wide_rows
from granary.plans.jobs import run_wide_load
from tests.conftest import lines_frame, wide_line


def made_up_lines(spark):
    texts = [
        wide_line("Chad", "2001", {2: "5"}),
        wide_line("Chad", "2002*", {2: " 7 "}),
        wide_line("Asia", "2003", {2: "12.5", 3: "-0.5", 26: "x", 27: "9223372036854775807.5"}),
        wide_line("Chad", "", {2: "1.4"}),
        "short,line",
    ]
    return lines_frame(spark, texts, header="a,b")


def test_each_data_line_is_typed_or_in_quarantine_with_a_reason(spark, tmp_out):
    path = f"{tmp_out}/typed"
    assert run_wide_load(made_up_lines(spark), path) == {"lines_read": 6}
    assert [r.line_id for r in read_typed_rows(spark, path).collect()] == [2]
    rejected = {r.line_id: r.reason for r in read_quarantine(spark, path).collect()}
    assert rejected == {
        3: "year is not an integer",
        4: "wheat_imports is not an integer within 64 bits",
        5: "year is not an integer",
        6: "year is not an integer",
    }
    recover_wide_rows(spark, path)
    assert sorted(r.line_id for r in read_typed_rows(spark, path).collect()) == [2, 3, 4]
    assert sorted(r.line_id for r in read_quarantine(spark, path).collect()) == [5, 6]
    with pytest.raises(Exception, match="(?i)exist"):
        recover_wide_rows(spark, path)


def test_repairs(spark):
    got = {r.line_id: r for r in recover_quarantined_lines(made_up_lines(spark)).collect()}
    assert (got[3].status, got[3].year, got[3].wheat_imports, got[3].repaired) == ("recovered", 2002, 7, [])
    assert (got[4].wheat_imports, got[4].wheat_stocks, got[4].maize_imports, got[4].maize_stocks) == (13, -1, None, None)
    assert got[4].repaired == ["wheat_imports", "wheat_stocks", "maize_imports", "maize_stocks"]
    assert (got[5].status, got[5].year, got[5].wheat_imports) == ("rejected", None, 1)
    assert (got[6].status, got[6].country) == ("rejected", "")


def test_traced_changes_name_their_lines_and_equal_the_plain_ones(spark):
    def line(year, wheat):
        return wide_line("India", str(year), {3: str(wheat), 27: "1", 51: "1", 75: "1"})

    lines = lines_frame(spark, [line(2001, 5), line(2000, 3)], "b.csv").unionByName(lines_frame(spark, [line(2000, 3)], "a.csv", start_id=9))
    traced = traced_stock_changes(lines)
    assert sorted(tuple(r)[:5] for r in traced.collect()) == [("a.csv", 0, "India", 2000, 0), ("b.csv", 0, "India", 2001, 2), ("b.csv", 1, "India", 2000, 0)]
    assert sorted(traced.drop("file_name", "line_no").collect()) == sorted(stock_changes(lines).collect())
