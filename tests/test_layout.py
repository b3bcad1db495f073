from granary.layout import IMPORT_POS, STOCK_POS, layout_rows
from granary.operators.wide import long_format_balances
from granary.sources.tables import read_field_layout, read_sheet_lines


def test_block_rule_matches_the_delivered_layout(spark, data_root):
    table = read_field_layout(spark, str(data_root / "sf0.001"))
    got = sorted((r["position"], r["name"], r["commodity"], r["element"]) for r in table.collect())
    assert got == sorted(layout_rows())
    names = {p: n for p, n, _, _ in layout_rows()}
    assert all(names[p].endswith("_imports") for p in IMPORT_POS.values())
    assert all(names[p].endswith("_stocks") for p in STOCK_POS.values())


def test_long_format_without_a_layout_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    lines = read_sheet_lines(spark, folder)
    with_table = long_format_balances(lines, read_field_layout(spark, folder))
    by_rule = long_format_balances(lines)
    assert sorted(map(tuple, with_table.collect())) == sorted(map(tuple, by_rule.collect()))
