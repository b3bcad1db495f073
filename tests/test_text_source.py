"""Raw text files read as numbered lines, across several files and input splits."""

import os

from granary.operators.frequency import field_frequency
from granary.sources.headers import drop_file_headers, drop_first_header
from granary.sources.text import read_text_lines


def write_files(folder, contents):
    os.makedirs(folder, exist_ok=True)
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")


def test_line_numbers_across_splits(spark, tmp_out):
    contents = {
        "b.csv": ["h1,h2"] + [f"b{i},{i}" for i in range(400)] + ["", "b-last"],
        "a.csv": ["h1,h2"] + [f"a{i},{i % 7}" for i in range(300)],
    }
    write_files(f"{tmp_out}/in", contents)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_text_lines(spark, f"{tmp_out}/in").collect()
        assert spark.read.text(f"{tmp_out}/in").rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r["file_name"], r["line_no"]): r["text"] for r in rows}
    want = {(name, i): t for name, lines in contents.items() for i, t in enumerate(lines)}
    assert got == want
    ids = sorted(r["line_id"] for r in rows)
    assert ids == list(range(len(rows)))


def test_header_rules_on_files(spark, tmp_out):
    write_files(f"{tmp_out}/in", {"a.csv": ["h", "x"], "b.csv": ["h", "y"]})
    lines = read_text_lines(spark, f"{tmp_out}/in")
    assert sorted(r["text"] for r in drop_file_headers(lines).collect()) == ["x", "y"]
    assert sorted(r["text"] for r in drop_first_header(lines).collect()) == ["h", "x", "y"]
    counts = dict(tuple(r) for r in field_frequency(lines).collect())
    assert counts == {"x": 1, "y": 1}


def test_compressed_files_are_numbered_too(spark, tmp_out):
    import gzip

    os.makedirs(f"{tmp_out}/gz")
    lines = ["h"] + [f"row {i}" for i in range(50)]
    with gzip.open(f"{tmp_out}/gz/a.csv.gz", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted((r["line_no"], r["text"]) for r in read_text_lines(spark, f"{tmp_out}/gz").collect())
    assert got == list(enumerate(lines))


def test_first_header_follows_full_paths(spark, tmp_out):
    write_files(f"{tmp_out}/in/a", {"z.csv": ["h", "x"]})
    write_files(f"{tmp_out}/in/b", {"a.csv": ["h", "y"]})
    lines = read_text_lines(spark, f"{tmp_out}/in/*/*.csv")
    kept = sorted((r["file_name"], r["text"]) for r in drop_first_header(lines).collect())
    # The first file by path is a/z.csv, although a.csv sorts first by name.
    assert kept == [("a.csv", "h"), ("a.csv", "y"), ("z.csv", "x")]
