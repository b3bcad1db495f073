"""Written outputs: text layouts, order across part files, refusing an existing folder."""

import os

import pytest
from pyspark.errors import PySparkException

from granary.plans.jobs import run_field_frequency, run_import_totals, run_series_by_country, run_stock_changes
from tests.conftest import lines_frame, wide_line


def read_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_field_frequency_tsv_and_tuples(spark, tmp_out):
    texts = ["a, b ,a", "A,,b,,", "", ",,,", '"x, y",1']
    lines = lines_frame(spark, texts, header="h1,h2,h3")
    report = run_field_frequency(lines, f"{tmp_out}/tsv")
    assert report["lines_read"] == 5
    assert read_lines(f"{tmp_out}/tsv") == ["\t2", '"x\t1', "1\t1", "A\t1", "a\t2", "b\t2", 'y"\t1']
    report = run_field_frequency(lines, f"{tmp_out}/tuples", form="tuples")
    assert report["lines_read"] == 6
    assert read_lines(f"{tmp_out}/tuples") == ["(,2)", '("x,1)', "(1,1)", "(A,1)", "(a,2)", "(b,2)", '(y",1)']


def test_output_folder_must_not_exist(spark, tmp_out):
    lines = lines_frame(spark, ["a"], header="h")
    run_field_frequency(lines, f"{tmp_out}/out")
    with pytest.raises(PySparkException):
        run_field_frequency(lines, f"{tmp_out}/out")


def test_import_report_is_fixed_width_and_never_cut(spark, tmp_out):
    long_name = "A country with a name of forty chars xx"
    texts = [
        wide_line("Egypt", "2020", {2: "10", 26: "5", 50: "", 74: "1"}),
        wide_line(long_name, "2020", {2: "1234567890"}),
    ]
    report = run_import_totals(lines_frame(spark, texts, header="h"), f"{tmp_out}/report")
    assert report["lines_read"] == 3
    files = [n for n in os.listdir(f"{tmp_out}/report") if n.startswith("part-")]
    assert len(files) == 1
    out = read_lines(f"{tmp_out}/report")
    assert out[0].startswith(long_name) and "1234567890" in out[0]
    assert out[1] == "Egypt" + " " * 30 + "\t       10\t        5\t        0\t        1\t       16"
    assert len(out[1]) == 85


def test_stock_changes_written_sorted_over_parts(spark, tmp_out):
    texts = [wide_line(c, str(y), {3: str(y % 7), 27: "1", 51: "2", 75: "3"})
             for c in ["Ukraine", "China", "India"] for y in range(2000, 2030)]
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        report = run_stock_changes(lines_frame(spark, texts), f"{tmp_out}/changes")
        assert report["lines_read"] == 90
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    out = [l.split("\t") for l in read_lines(f"{tmp_out}/changes")]
    keys = [(r[0], int(r[1])) for r in out]
    assert keys == sorted(keys) and len(keys) == 90


def test_series_files_keep_each_country_together(spark, tmp_out):
    texts = [wide_line(c, str(y), {3: str(y), 27: "1", 51: "2", 75: "3"})
             for y in range(2025, 1990, -1) for c in ["China", "India", " China", "Russia"]]
    assert run_series_by_country(lines_frame(spark, texts), f"{tmp_out}/series")["lines_read"] == len(texts)
    frame = spark.read.parquet(f"{tmp_out}/series")
    from pyspark.sql import functions as F

    per_file = frame.select("country", F.col("_metadata.file_name").alias("f")).groupBy("country").agg(
        F.count_distinct("f").alias("files")
    ).collect()
    assert all(r["files"] == 1 for r in per_file) and len(per_file) == 4
    import pyarrow.parquet as pq

    for name in os.listdir(f"{tmp_out}/series"):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(tmp_out, "series", name)).to_pylist()
            seen, last = [], None
            for row in t:
                if row["country"] != last:
                    assert row["country"] not in seen  # contiguous
                    seen.append(row["country"])
                    last = row["country"]
                    prev_year = None
                assert prev_year is None or row["year"] >= prev_year
                prev_year = row["year"]


def test_current_panel_written_keyed(spark, tmp_out):
    from granary.plans.jobs import run_current_panel

    texts = [wide_line("Chad", "2020", {2: "1"}), wide_line("Chad", "2020", {2: "2"}), wide_line("Chad", "2021", {2: "x"})]
    report = run_current_panel(lines_frame(spark, texts, header="h"), f"{tmp_out}/panel")
    assert report["lines_read"] == 4
    rows = spark.read.parquet(f"{tmp_out}/panel").collect()
    assert [(r["country"], r["year"], r["wheat_imports"]) for r in rows] == [("Chad", 2020, 2)]


def test_report_is_in_order_from_many_partitions(spark, tmp_out):
    from granary.sinks.text import write_fixed_width_report

    rows = spark.range(500).selectExpr("format_string('k%04d', (id * 37) % 500) AS country", "id AS n").repartition(20, "n")
    write_fixed_width_report(rows, "country", ["n"], f"{tmp_out}/report")
    lines = [r.value for r in spark.read.text(f"{tmp_out}/report").collect()]
    assert len(lines) == 500 and lines == sorted(lines)
