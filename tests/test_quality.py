"""Status rules of the quality reports on small made-up inputs."""

from granary.layout import layout_rows
from granary.operators.quality import header_check, manifest_line_check, measure_parse_errors
from tests.conftest import lines_frame, wide_line


def test_parse_errors_per_rule(spark):
    texts = [
        wide_line("Chad", "2020", {2: " 5", 3: " 7 ", 26: "12", 27: ""}),  # padded import rejected, padded stock fine
        wide_line("Peru", "20x", {3: "1", 27: "1", 51: "1", 75: "1"}),
        "a,b",  # short line: stocks and year past the end are empty, hence rejected
    ]
    got = {(r["line_id"], r["position"]): (r["rule"], r["value"], r["country"])
           for r in measure_parse_errors(lines_frame(spark, texts, header="h")).collect()}
    assert got[(2, 2)] == ("import", " 5", "Chad")
    assert (2, 3) not in got and (2, 26) not in got
    assert got[(2, 27)] == ("stock", "", "Chad")
    assert got[(3, 97)] == ("year", "20x", "Peru")
    assert got[(4, 97)] == ("year", "", None) and got[(4, 3)] == ("stock", "", None)
    assert not any(k[0] == 4 and v[0] == "import" for k, v in got.items())


def test_header_statuses(spark):
    layout = spark.createDataFrame([(p, n) for p, n, _, _ in layout_rows()], "position int, name string")
    exact = ",".join(n for _, n, _, _ in sorted(layout_rows()))
    renamed = exact.replace("_", " ").title()
    files = [("a.csv", exact), ("b.csv", renamed), ("c.csv", wide_line("Chad", "2020"))]
    lines = None
    for i, (name, first) in enumerate(files):
        f = lines_frame(spark, [first, "x"], file_name=name, start_id=i * 10)
        lines = f if lines is None else lines.unionByName(f)
    got = {r["file_name"]: (r["status"], r["n_fields"]) for r in header_check(lines, layout).collect()}
    assert got == {"a.csv": ("exact", 99), "b.csv": ("renamed", 99), "c.csv": ("other", 98)}


def test_manifest_statuses(spark):
    lines = lines_frame(spark, ["x", "y"], file_name="ok.csv", header="h").unionByName(
        lines_frame(spark, ["x"], file_name="bad.csv", header="h", start_id=10)
    ).unionByName(lines_frame(spark, ["x"], file_name="nolist.csv", header="h", start_id=20)).unionByName(
        lines_frame(spark, ["x"], file_name="nodecl.csv", header="h", start_id=30)
    )
    files = spark.createDataFrame(
        [("ok.csv", 2), ("ok.csv", 2), ("bad.csv", 1), ("bad.csv", 3), ("nodecl.csv", None), ("gone.csv", 4)],
        "file_name string, declared_lines int",
    )
    got = {r["file_name"]: (r["status"], r["n_entries"], r["actual_lines"]) for r in manifest_line_check(lines, files).collect()}
    assert got == {
        "ok.csv": ("ok", 2, 2),
        "bad.csv": ("mismatch", 2, 1),
        "nolist.csv": ("unlisted", 0, 1),
        "nodecl.csv": ("undeclared", 1, 1),
        "gone.csv": ("missing", 1, 0),
    }
