"""Complete and overdue files, over restarts of the stream."""

from pyspark.sql import functions as F

from granary.streaming.completion import read_file_completion, stream_file_completion
from granary.streaming.sources import line_stream
from tests.conftest import lines_frame
from tests.test_streaming import land


def test_each_file_is_reported_once(spark, tmp_out):
    # Made-up deliveries: a.csv comes in two parts, b.csv lacks a line, c.csv has no declared number.
    manifest = [("a.csv", 3, "2024-01-01"), ("a.csv", None, "2024-02-01"), ("b.csv", 5, "2024-01-01"), ("c.csv", None, "2024-01-01"), ("d.csv", 1, "2024-06-01")]
    files = spark.createDataFrame(manifest, "file_name string, declared_lines int, t string").withColumn("received_at", F.to_timestamp_ntz("t"))

    def lines(name, n, day, start=0):
        rows = lines_frame(spark, ["x"] * n, file_name=name, start_id=start)
        return rows.withColumn("received_at", F.to_timestamp_ntz(F.lit(day))).withColumn("line_no", F.col("line_no") + start)

    def run():
        stream_file_completion(line_stream(spark, f"{tmp_out}/landing/drop-*"), files, f"{tmp_out}/out", f"{tmp_out}/ckpt")
        return {r.file_name: (r.status, r.n_lines, str(r.reported_at)[:10]) for r in read_file_completion(spark, f"{tmp_out}/out").collect()}

    land(lines("a.csv", 2, "2024-01-01").unionByName(lines("b.csv", 4, "2024-01-01")).unionByName(lines("c.csv", 2, "2024-01-01")), f"{tmp_out}/landing", 0)
    assert run() == {}
    land(lines("a.csv", 2, "2024-01-01", start=2), f"{tmp_out}/landing", 1)
    complete = {"a.csv": ("complete", 3, "2024-01-01")}
    assert run() == complete
    land(lines("d.csv", 2, "2024-06-01"), f"{tmp_out}/landing", 2)
    late = {"b.csv": ("overdue", 3, "2024-01-31"), "c.csv": ("overdue", 1, "2024-01-31"), "d.csv": ("complete", 1, "2024-06-01")}
    assert run() == complete | late
    land(lines("b.csv", 3, "2024-06-01", start=4), f"{tmp_out}/landing", 3)
    assert run() == complete | late
