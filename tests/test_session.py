from granary.sources.tables import read_sheet_lines


def test_lines_of_one_row_group_are_spread_on_request(spark, data_root):
    lines = read_sheet_lines(spark, str(data_root / "sf0.01"), spread=True)
    sizes = [n for n in lines.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    assert len(sizes) >= spark.sparkContext.defaultParallelism / 2 and max(sizes) < sum(sizes) / 2
