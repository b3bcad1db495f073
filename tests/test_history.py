"""The panel at any past moment, and import totals without withdrawn files."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from granary.operators.history import read_panel_as_of, read_panel_history, write_panel_history
from granary.operators.panel import current_panel
from granary.sources.tables import read_sheet_files, read_sheet_lines
from granary.streaming import retractions
from tests.conftest import wide_line


def made_up_lines(spark, rows):
    """Lines of (file, arrival, line number, country, year, wheat imports)."""
    made = [(i, f, n, t, wide_line(c, y, {2: w})) for i, (f, t, n, c, y, w) in enumerate(rows)]
    frame = spark.createDataFrame(made, "line_id bigint, file_name string, line_no int, t string, text string")
    return frame.select("line_id", "file_name", "line_no", F.to_timestamp_ntz("t").alias("received_at"), "text")


def test_every_moment_equals_the_panel_of_the_lines_so_far(spark, data_root, tmp_out):
    lines = read_sheet_lines(spark, str(data_root / "odd")).cache()
    write_panel_history(lines, f"{tmp_out}/history")
    moments = sorted(r[0] for r in lines.select("received_at").distinct().collect())
    for moment in [datetime(1990, 1, 1), *random.Random(1).sample(moments, 3), moments[-1]]:
        panel = current_panel(lines.where(F.col("received_at") <= F.lit(moment).cast("timestamp_ntz")))
        expected = sorted(panel.drop("received_at").collect(), key=repr)
        assert sorted(read_panel_as_of(spark, f"{tmp_out}/history", moment).drop("valid_from", "valid_to").collect(), key=repr) == expected


def test_ties_and_equal_replacements(spark, tmp_out):
    rows = [
        ("a", "2024-01-01 00:00:00", 1, "Peru", "2020", "1"),
        ("b", "2024-01-01 00:00:00", 1, "Peru", "2020", "2"),  # wins the tie by its file name
        ("c", "2024-03-01 00:00:00", 1, "Peru", "2020", "2"),  # equal figures, but a new record
        ("c", "2024-03-01 00:00:00", 2, "Chad", "2020", ""),
    ]
    write_panel_history(made_up_lines(spark, rows), f"{tmp_out}/history")
    found = {(r.line_id, str(r.valid_to)[:10], r.wheat_imports) for r in read_panel_history(spark, f"{tmp_out}/history").collect()}
    assert found == {(1, "2024-03-01", 2), (2, "None", 2), (3, "None", None)}


def made_up_files(spark, rows):
    frame = spark.createDataFrame(rows, "file_name string, t string, supersedes string")
    return frame.select("file_name", F.to_timestamp_ntz("t").alias("received_at"), "supersedes")


def test_a_withdrawn_file_is_taken_out_again(spark, tmp_out):
    lines = made_up_lines(spark, [
        ("a", "2024-01-05 00:00:00", 1, "Peru", "2020", "10"), ("a", "2024-01-05 00:00:00", 2, "Chad", "2020", "7"),
        ("b", "2024-02-05 00:00:00", 1, "Peru", "2020", "5"),
        ("c", "2024-04-01 00:00:00", 1, "Peru", "2020", "bad"),  # withdrawn in the month of its arrival: never counted
    ])
    files = made_up_files(spark, [("b", "2024-02-05 00:00:00", None), ("d", "2024-03-09 00:00:00", "a"), ("d", "2024-05-09 00:00:00", "a"), ("e", "2024-04-30 00:00:00", "c")])
    retractions.update_totals(spark, lines, files, tmp_out)
    found = sorted((r.month.month, r.country, r.n_lines, r.wheat, r.change) for r in retractions.read_totals(spark, tmp_out).collect())
    assert found == [(1, "Chad", 1, 7, 7), (1, "Peru", 1, 10, 10), (2, "Peru", 2, 15, 5), (3, "Chad", 0, 0, -7), (3, "Peru", 1, 5, -10)]
    assert [tuple(r) for r in retractions.read_current_totals(spark, tmp_out).collect()] == [("Peru", 5, 0, 0, 0, 5)]
    with pytest.raises(PySparkException, match="malformed"):
        retractions.update_totals(spark, lines, files.where("supersedes is null"), f"{tmp_out}/other")


def test_resuming_gives_the_same_totals(spark, data_root, tmp_out):
    lines, files = read_sheet_lines(spark, str(data_root / "odd")).cache(), read_sheet_files(spark, str(data_root / "odd"))
    retractions.update_totals(spark, lines, files, f"{tmp_out}/once")
    tmp = f"{tmp_out}/steps"
    for until in (date(2021, 6, 30), date(2021, 6, 1), date(2024, 1, 1), None, None):
        retractions.update_totals(spark, lines, files, tmp, until)
        # What a run leaves that stops before its end is not looked at.
        spark.range(1).write.mode("overwrite").parquet(f"{tmp}/until-2030-01-01-stopped/files")
    assert sorted(retractions.read_totals(spark, tmp).collect()) == sorted(retractions.read_totals(spark, f"{tmp_out}/once").collect())


def test_nothing_has_arrived(spark, tmp_out):
    retractions.update_totals(spark, made_up_lines(spark, []), made_up_files(spark, []), tmp_out)
    with pytest.raises(FileNotFoundError):
        retractions.read_totals(spark, tmp_out)
