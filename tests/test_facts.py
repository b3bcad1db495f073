"""The table of figures per reference area, and the lines left for review."""

from granary.operators.facts import read_balance_facts, write_balance_facts
from tests.conftest import lines_frame, wide_line


def test_facts_and_review(spark, tmp_out):
    texts = [
        wide_line("Norland", "2001", {0: "5", 11: "2.5", 13: "t"}),
        wide_line(" NORLAND", "2001", {0: " 7 ", 1: "n/a", 24: "-3"}),  # later line: wins with all its figures
        wide_line("Norland", "2002*", {0: "1"}),
        wide_line("Nowhere", "2001", {0: "1"}),
        wide_line("Twin", "2001", {0: "1"}),
        "1,2,3",
    ]
    areas = spark.createDataFrame([(1, "Norland", None), (2, "Twin", None), (3, "Twin", None)], "area_id bigint, name string, aliases array<string>")
    layout = [(0, "wheat", "production", "integer"), (1, "wheat", "exports", "integer"), (11, "wheat", "yield", "decimal"),
              (13, "wheat", "unit", "text"), (24, "maize", "production", "integer"), (97, None, None, "integer")]
    layout = spark.createDataFrame(layout, "position int, commodity string, element string, kind string")
    write_balance_facts(lines_frame(spark, texts, header="h"), areas, layout, f"{tmp_out}/facts")
    facts = sorted(tuple(r) for r in read_balance_facts(spark, f"{tmp_out}/facts").collect())
    assert facts == [(1, 2001, 0, "wheat", "production", 7.0, 3), (1, 2001, 24, "maize", "production", -3.0, 3)]
    review = {r.line_id: r.reason for r in spark.read.parquet(f"{tmp_out}/facts/review").collect()}
    assert review == {4: "year is not an integer", 5: "area name is unresolved", 6: "area name is ambiguous", 7: "area name is missing"}
