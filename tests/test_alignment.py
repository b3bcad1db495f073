"""Lines with a comma too many or too few."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from granary.operators.alignment import Repair, learn_habits, realigned_lines
from granary.sources.headers import drop_file_headers
from granary.sources.tables import read_field_layout, read_sheet_lines


def test_damaged_lines_are_restored(spark, data_root):
    # Real lines; the damage is made up here, at random commas before the area name.
    folder = str(data_root / "sf0.001")
    rng = random.Random(4)
    rows = []
    for line in drop_file_headers(read_sheet_lines(spark, folder)).orderBy("line_id").collect():
        fields = line.text.split(",")
        at = rng.randrange(1, 97)
        damage = rng.choice(["none", "extra", "missing"])
        start, end = ",".join(fields[:at]), ",".join(fields[at:])
        rows.append((line.text, {"none": line.text, "extra": f"{start},,{end}", "missing": start + end}[damage], damage))
    rows += [(None, None, "odd"), ("", "", "odd"), ("no commas", "no commas", "odd"), ("," * 300, "," * 300, "odd")]
    lines = spark.createDataFrame(rows, "original string, text string, damage string")
    found = realigned_lines(lines, read_field_layout(spark, folder)).withColumn("right", F.col("restored_text").eqNullSafe(F.col("original"))).collect()
    assert len(found) == len(rows)
    share = {d: [r.right for r in found if r.damage == d] for d in ("none", "extra", "missing", "odd")}
    assert all(share["odd"]) and sum(share["none"]) >= 0.999 * len(share["none"])
    damaged = share["extra"] + share["missing"]
    assert sum(damaged) >= 0.75 * len(damaged)
    assert all((r.restored_text or "").replace(",", "") == (r.text or "").replace(",", "") for r in found)


def test_nothing_to_learn_from(spark, data_root):
    layout = read_field_layout(spark, str(data_root / "sf0.001"))
    moved = ["," * 95 + "Egypt,2001", "," * 97 + "Egypt,2001", "5" * 40 + "," * 95 + "Egypt,2001"]
    found = realigned_lines(spark.createDataFrame([(t,) for t in moved], "text string"), layout).collect()
    assert [r.restored_text.split(",")[96:] for r in found] == [["Egypt", "2001"]] * 3
    assert realigned_lines(spark.createDataFrame([], "text string"), layout).isEmpty()


def test_lines_are_restored_alike_alone_and_together(spark, data_root):
    folder = str(data_root / "sf0.001")
    lines = drop_file_headers(read_sheet_lines(spark, folder))
    habits = learn_habits(lines.select(F.split("text", ",", -1).alias("_f")).filter("_f[97] RLIKE '^[0-9]{4}$'"), read_field_layout(spark, folder))
    # Real lines; the damage is made up here, at a comma that moves with the line.
    fields = [r.text.split(",") for r in lines.orderBy("line_id").limit(60).collect()]
    extra = [",".join(f[: 1 + i % 90] + [""] + f[1 + i % 90 :]) for i, f in enumerate(fields)]
    missing = [",".join(f[: i % 90] + [f[i % 90] + f[i % 90 + 1]] + f[i % 90 + 2 :]) for i, f in enumerate(fields)]
    right = 0
    for shift, texts in ((1, extra), (-1, missing)):
        together = Repair(habits).restore(pa.array(texts), shift)
        assert together == [Repair(habits).restore(pa.array([t]), shift)[0] for t in texts]
        right += sum(a == ",".join(f) for a, f in zip(together, fields))
    assert right >= 0.75 * 2 * len(fields)
