"""Streaming and incremental jobs: restarts neither lose nor repeat lines."""

import os

from pyspark.sql import functions as F

from granary.operators.frequency import field_frequency
from granary.operators.imports import import_totals
from granary.operators.panel import current_panel
from granary.operators.stocks import stock_changes
from granary.streaming import incremental, jobs
from granary.streaming.sources import line_stream
from tests.conftest import lines_frame, wide_line


HEADER = ",".join(f"field_{i}" for i in range(98))


def stock_line(country, year, wheat, imports="1"):
    return wide_line(country, str(year), {2: imports, 3: str(wheat), 27: "1", 51: "2", 75: "3"})


def land(lines, folder, i):
    """Write one drop of lines; modification times follow the drop number."""
    target = f"{folder}/drop-{i:03d}"
    lines.coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        os.utime(os.path.join(target, name), (1_700_000_000 + i, 1_700_000_000 + i))


def drops(spark):
    a = lines_frame(spark, [stock_line("China", 2000, 10), stock_line("China", 2003, 7), stock_line("India", 2001, 5)],
                    file_name="a.csv", header=HEADER)
    b = lines_frame(spark, [stock_line("China", 2001, 4),
                            stock_line("World", 2001, 9, "x")], file_name="b.csv", start_id=100, header=HEADER)
    c = lines_frame(spark, [stock_line(" China", 2002, 3), stock_line("China", 2002, 12)], file_name="c.csv",
                    start_id=200, header=HEADER)
    return [a, b, c]


def test_streams_resume_from_checkpoint(spark, tmp_out):
    parts = drops(spark)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    landing, ckpt = f"{tmp_out}/landing", f"{tmp_out}/ckpt"
    runs = {
        "freq": (jobs.stream_field_frequency, jobs.read_field_frequency, field_frequency(everything)),
        "stocks": (jobs.stream_stock_changes, jobs.read_stock_changes, stock_changes(everything)),
        "panel": (jobs.stream_current_panel, jobs.read_current_panel, current_panel(everything)),
    }
    land(parts[0], landing, 0)
    land(parts[1], landing, 1)
    for name, (start, _, _) in runs.items():
        start(line_stream(spark, f"{landing}/drop-*"), f"{tmp_out}/{name}", f"{ckpt}/{name}")
    # Later drop arrives after a stop; the same checkpoints resume the queries.
    land(parts[2], landing, 2)
    for name, (start, read, want) in runs.items():
        start(line_stream(spark, f"{landing}/drop-*"), f"{tmp_out}/{name}", f"{ckpt}/{name}")
        got = sorted(tuple(r) for r in read(spark, f"{tmp_out}/{name}").collect())
        assert got == sorted(tuple(r) for r in want.collect()), name


def test_streamed_wide_load_lands_each_line_once(spark, tmp_out):
    parts = drops(spark)
    for i, p in enumerate(parts):
        land(p, f"{tmp_out}/landing", i)
    jobs.stream_wide_load(line_stream(spark, f"{tmp_out}/landing/drop-*"), f"{tmp_out}/out", f"{tmp_out}/ckpt")
    valid, bad = jobs.read_wide_load(spark, f"{tmp_out}/out")
    data_ids = sorted(r["line_id"] for p in parts for r in p.filter("line_no > 0").collect())
    got = sorted([r["line_id"] for r in valid.collect()] + [r["line_id"] for r in bad.collect()])
    assert got == data_ids
    assert [r["line_id"] for r in bad.collect()] == [102]  # the line with an import of 'x'


def test_incremental_merges_resume_without_double_counting(spark, tmp_out):
    parts = drops(spark)
    lines = parts[0].unionByName(
        parts[1].withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 40 DAYS"))
    ).unionByName(parts[2].withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 80 DAYS")))
    lines = lines.filter(~F.col("text").contains(",x,"))
    state = f"{tmp_out}/state"
    incremental.incremental_import_totals(spark, lines, state, period="month", max_batches=1)
    first = incremental.read_import_totals(spark, state).collect()
    assert first != import_totals(lines).collect()
    incremental.incremental_import_totals(spark, lines, state, period="month")
    incremental.incremental_import_totals(spark, lines, state, period="month")
    assert incremental.read_import_totals(spark, state).collect() == import_totals(lines).collect()

    panel_state = f"{tmp_out}/panel"
    incremental.current_panel_upsert(spark, lines, panel_state, period="month", max_batches=2)
    incremental.current_panel_upsert(spark, lines, panel_state, period="month")
    got = sorted(tuple(r) for r in incremental.read_panel(spark, panel_state).collect())
    assert got == sorted(tuple(r) for r in current_panel(lines).collect())


def test_malformed_import_stops_without_committing_its_batch(spark, tmp_out):
    import pytest

    good = lines_frame(spark, [stock_line("Chad", 2000, 1, "5")], file_name="a.csv", header=HEADER)
    bad = lines_frame(spark, [stock_line("Chad", 2001, 1, "5.0")], file_name="b.csv", start_id=50, header=HEADER)
    bad = bad.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 40 DAYS"))
    state = f"{tmp_out}/state"
    with pytest.raises(Exception):
        incremental.incremental_import_totals(spark, good.unionByName(bad), state, period="month")
    # The first batch stays committed; the failed one left nothing behind.
    committed = spark.read.parquet(f"{state}/commits").select("file_name").distinct().collect()
    assert [r["file_name"] for r in committed] == ["a.csv"]
    assert [tuple(r) for r in incremental.read_import_totals(spark, state).collect()] == [("Chad", 5, 0, 0, 0, 5)]

    landing = f"{tmp_out}/landing"
    land(good, landing, 0)
    land(bad, landing, 1)
    with pytest.raises(Exception):
        jobs.stream_import_totals(line_stream(spark, f"{landing}/drop-*"), f"{tmp_out}/out", f"{tmp_out}/ckpt")


def test_raw_text_files_stream_into_a_line_table(spark, tmp_out):
    from granary.operators.frequency import field_frequency
    from granary.sources.text import read_text_lines
    from granary.streaming.text import ingest_text_stream, line_table_glob, text_line_stream

    drops = {
        "a.csv": ["h1,h2", "x, y", "x,,", ""],
        "b.csv": ["h1,h2"] + [f"v{i % 7},{i}" for i in range(200)],
        "c.csv": ["h1,h2", "late,line"],
    }
    landing = f"{tmp_out}/text"
    os.makedirs(landing)
    for i, (name, lines) in enumerate(drops.items()):
        path = os.path.join(landing, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i == 1:
            # Ingest what has landed so far, then resume after the last file arrives.
            ingest_text_stream(text_line_stream(spark, landing), f"{tmp_out}/lines", f"{tmp_out}/ckpt")
    ingest_text_stream(text_line_stream(spark, landing), f"{tmp_out}/lines", f"{tmp_out}/ckpt")
    ingest_text_stream(text_line_stream(spark, landing), f"{tmp_out}/lines", f"{tmp_out}/ckpt")
    table = spark.read.parquet(line_table_glob(f"{tmp_out}/lines"))
    got = sorted((r["file_name"], r["line_no"], r["text"]) for r in table.collect())
    assert got == sorted((n, i, t) for n, ls in drops.items() for i, t in enumerate(ls))
    assert table.select("line_id").distinct().count() == table.count()
    # The ingested table feeds the streaming jobs like any line table.
    jobs.stream_field_frequency(line_stream(spark, line_table_glob(f"{tmp_out}/lines")), f"{tmp_out}/freq", f"{tmp_out}/ck2")
    want = sorted(map(tuple, field_frequency(read_text_lines(spark, landing)).collect()))
    assert sorted(map(tuple, jobs.read_field_frequency(spark, f"{tmp_out}/freq").collect())) == want


def test_text_files_are_batched_by_size(spark, tmp_path):
    from granary.streaming.text import ingest_text_stream, line_table_glob, text_line_stream

    (tmp_path / "in").mkdir()
    for i in range(12):
        (tmp_path / "in" / f"{i}.csv").write_text(f"header\n{i}\n")
    for size, batches in ((1 << 20, 1), (40, 3)):  # four files of 9 or 10 bytes fit 40
        out = str(tmp_path / f"out-{size}")
        ingest_text_stream(text_line_stream(spark, str(tmp_path / "in"), max_bytes_per_trigger=size), out, str(tmp_path / f"ckpt-{size}"))
        table = spark.read.parquet(line_table_glob(out))
        assert sorted((r.file_name, r.line_no, r.text) for r in table.collect()) == sorted((f"{i}.csv", n, t) for i in range(12) for n, t in enumerate(["header", str(i)]))
        assert len(list((tmp_path / f"out-{size}").glob("batch-*"))) == batches


def test_a_repeated_text_batch_is_stored_once_after_a_failed_attempt(spark, tmp_path):
    from granary.sources.text import raw_text_columns
    from granary.streaming.text import _ingest_batch, line_table_glob

    (tmp_path / "in.csv").write_text("a\nb\nc\n")
    batch = raw_text_columns(spark.read.text(str(tmp_path / "in.csv")))
    (tmp_path / "out" / "batch-000000000000" / "_temporary").mkdir(parents=True)  # what a stopped write leaves
    for _ in range(2):
        _ingest_batch(str(tmp_path / "out"))(batch, 0)
    assert spark.read.parquet(line_table_glob(str(tmp_path / "out")) + "-*").count() == 3


def test_a_batch_commits_in_one_file(spark, tmp_path):
    from pathlib import Path

    lines = lines_frame(spark, [], "f0.csv")
    for i in range(6):
        lines = lines.unionByName(lines_frame(spark, [wide_line("Chad", "2001", {2: str(i)})], f"f{i}.csv", start_id=10 * i))
    incremental.incremental_import_totals(spark, lines.filter("text IS NOT NULL"), str(tmp_path / "state"))
    assert len(list(Path(tmp_path, "state", "commits").glob("part-*"))) == 1


def test_a_stored_table_keeps_one_row_per_key_through_repeats_and_stops(spark, tmp_out):
    from granary.streaming.tables import merge_batch, read_merged

    def batch(*rows):
        return spark.createDataFrame(list(rows), "key string, n bigint")

    write = merge_batch(tmp_out, ["key"])
    write(batch(("a", 1), ("b", 1)), 0)
    write(batch(("a", 2)), 1)
    os.makedirs(f"{tmp_out}/snapshot-000000000002-stopped")  # what a stopped write leaves
    write = merge_batch(tmp_out, ["key"])  # a new run repeats the last batch
    write(batch(("a", 2)), 1)
    for i in range(2, 6):
        write(batch(("b", i), ("c", 1)), i)
    assert sorted(map(tuple, read_merged(spark, tmp_out).collect())) == [("a", 2), ("b", 5), ("c", 1)]
    assert len([x for x in os.listdir(tmp_out) if not x.endswith("stopped")]) == 4  # two of each run


def test_a_late_year_recomputes_only_itself_and_the_next_record(spark, tmp_out):
    from granary.streaming.jobs import _stock_change_batch

    years = [(2000, 10), (2002, 7), (2002, 9), (2005, 1), (2006, 3)]
    first = lines_frame(spark, [stock_line("China", y, v) for y, v in years])
    late = lines_frame(spark, [stock_line("China", 2001, 4)], start_id=100)
    write = _stock_change_batch(tmp_out)
    write(first, 0)
    write(late, 1)
    write(late, 1)
    changes = spark.read.parquet(f"{tmp_out}/changes")
    assert {(r.year, r.wheat_change) for r in changes.filter("_batch_id = 1").collect()} == {(2001, -6), (2002, 3)}
    got = sorted(tuple(r) for r in jobs.read_stock_changes(spark, tmp_out).collect())
    assert got == sorted(tuple(r) for r in stock_changes(first.unionByName(late)).collect())
