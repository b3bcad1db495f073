"""Small worked cases of the three jobs, including the failure cases.

All lines here are made up for the tests, with deliberately malformed values
where a case needs them.
"""

import pytest
from pyspark.errors import PySparkException

from granary.operators.frequency import field_counts, field_frequency
from granary.operators.imports import import_totals
from granary.operators.stocks import stock_changes
from granary.sources.headers import drop_first_header
from tests.conftest import lines_frame, wide_line


def imports_line(country, year, wheat="", maize="", barley="", oil=""):
    return wide_line(country, year, {2: wheat, 26: maize, 50: barley, 74: oil})


def stocks_line(country, year, wheat="", maize="", barley="", oil=""):
    return wide_line(country, year, {3: wheat, 27: maize, 51: barley, 75: oil})


def test_field_frequency_golden(spark):
    texts = ["a, b ,a", "A,,b,,", "", ",,,", '"x, y",1']
    lines = lines_frame(spark, texts, header="h1,h2,h3")
    got = [tuple(r) for r in field_frequency(lines).collect()]
    assert got == [("", 2), ('"x', 1), ("1", 1), ("A", 1), ("a", 2), ("b", 2), ('y"', 1)]


def test_field_frequency_first_header_only(spark):
    a = lines_frame(spark, ["x"], file_name="a.csv", header="h")
    b = lines_frame(spark, ["y"], file_name="b.csv", header="h", start_id=10)
    got = dict(tuple(r) for r in field_counts(drop_first_header(a.unionByName(b))).collect())
    # The second file's header is counted like data.
    assert got == {"x": 1, "y": 1, "h": 1}


def test_import_totals_golden(spark):
    texts = [
        imports_line("Egypt", "2019", "10", "5", "", "1"),
        imports_line("Egypt", "2020", "+20", "", "003", "2"),
        imports_line("World", "2020", "x", "1", "1", "1"),
        imports_line("North America", "2020", "7", "0", "0", "0"),
        imports_line("Chad", "2020"),
        imports_line(" World", "2020", "1", "1", "1", "1"),
    ]
    lines = lines_frame(spark, texts, header="header")
    got = [tuple(r) for r in import_totals(lines).collect()]
    assert got == [
        (" World", 1, 1, 1, 1, 4),
        ("Chad", 0, 0, 0, 0, 0),
        ("Egypt", 30, 5, 3, 3, 41),
        ("North America", 7, 0, 0, 0, 7),
    ]


def test_import_totals_do_not_overflow(spark):
    texts = [imports_line("Egypt", "2020", "2147483647"), imports_line("Egypt", "2021", "1")]
    got = import_totals(lines_frame(spark, texts, header="h")).collect()
    assert got[0]["wheat"] == 2147483648


@pytest.mark.parametrize("bad", ["5.0", " 5", " "])
def test_import_totals_fail_on_malformed_import(spark, bad):
    lines = lines_frame(spark, [imports_line("Egypt", "2020", bad)], header="h")
    with pytest.raises(PySparkException):
        import_totals(lines).collect()


def test_import_totals_fail_on_short_row(spark):
    lines = lines_frame(spark, ["a,b,c"], header="h")
    with pytest.raises(PySparkException):
        import_totals(lines).collect()


def test_stock_changes_golden(spark):
    texts = [
        stocks_line("China", "2021", "90", "60", "5", "1"),
        stocks_line("China", "2018", "100", "50", "5", "2"),
        stocks_line("China", "2019", " 120 ", "45", "5", "4"),
        stocks_line("India", "2020", "7", "7", "7", "7"),
        stocks_line(" China", "2020", "1", "1", "1", "1"),
        stocks_line("Peru", "2020"),
    ]
    got = [tuple(r) for r in stock_changes(lines_frame(spark, texts)).collect()]
    assert got == [
        (" China", 2020, 0, 0, 0, 0),
        ("China", 2018, 0, 0, 0, 0),
        ("China", 2019, 20, -5, 0, 2),
        ("China", 2021, -30, 15, 0, -3),
        ("India", 2020, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("bad", ["", "5.0"])
def test_stock_changes_fail_on_malformed_stock(spark, bad):
    lines = lines_frame(spark, [stocks_line("China", "2020", bad, "1", "1", "1")])
    with pytest.raises(PySparkException):
        stock_changes(lines).collect()


def test_stock_changes_series_law(spark):
    texts = [stocks_line("Russia", str(y), str(y * 3 % 17), str(y % 5), "1", str(-y)) for y in range(1990, 2010, 3)]
    texts += [stocks_line("Russia", "1993", "4", "4", "4", "4")]  # a repeated year
    got = stock_changes(lines_frame(spark, texts)).collect()
    levels = sorted((int(t.split(",")[97]), int(t.split(",")[3])) for t in texts)
    assert sum(r["wheat_change"] for r in got) == levels[-1][1] - levels[0][1]


def test_a_data_line_equal_to_the_header_stays(spark):
    from granary.sources.headers import drop_file_headers

    lines = lines_frame(spark, ["a,b", "h1,h2", "c,d"], header="h1,h2")
    assert [r["text"] for r in drop_file_headers(lines).orderBy("line_no").collect()] == ["a,b", "h1,h2", "c,d"]


def test_short_line_error_names_the_position(spark):
    lines = lines_frame(spark, ["a,b,c"], header="h")
    with pytest.raises(PySparkException, match="no field at position 96"):
        import_totals(lines).collect()


def test_superseded_files_are_left_out_before_parsing(spark):
    from granary.operators.imports import effective_import_totals, import_totals_by_source

    old = lines_frame(spark, [imports_line("Chad", "2020", "5.0")], file_name="old.csv", header="h")
    new = lines_frame(spark, [imports_line("Chad", "2020", "7")], file_name="new.csv", header="h", start_id=10)
    files = spark.createDataFrame(
        [("old.csv", "NSO", None), ("new.csv", "NSO", "old.csv"), ("new.csv", "AGRI", "old.csv")],
        "file_name string, source string, supersedes string",
    )
    lines = old.unionByName(new)
    # The malformed import sits in a superseded file, so it is never parsed.
    assert [tuple(r) for r in effective_import_totals(lines, files).collect()] == [("Chad", 7, 0, 0, 0, 7)]
    by_source = [tuple(r) for r in import_totals_by_source(new, files).collect()]
    assert by_source == [("AGRI", "Chad", 7, 0, 0, 0, 7)]
