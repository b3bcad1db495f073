"""Physical plans keep the work inside Spark: pushed filters, partial aggregation, no Python rows."""

import pytest

from granary import queries as q


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("query", [q.field_frequency, q.import_totals, q.current_panel, q.field_profile])
def test_no_python_evaluation_and_partial_aggregation(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_" in plan


@pytest.mark.parametrize(
    "query, columns",
    [
        (q.field_frequency, {"line_no", "text"}),
        (q.import_totals, {"line_id", "line_no", "text"}),
        (q.load_wide_rows, {"line_id", "file_name", "line_no", "received_at", "text"}),
    ],
)
def test_header_filter_and_pruning_reach_the_scan(spark, folder, query, columns):
    plan = query(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,0))]" in plan
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {field.split(":")[0] for field in schema.split(",")} == columns


def test_split_runs_once_per_line(spark, folder):
    plan = q.load_wide_rows(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


@pytest.mark.parametrize("query", [q.field_frequency_by_position, q.field_profile])
def test_lines_are_dealt_into_bounded_pieces_before_their_fields_are_counted(spark, folder, query):
    plan = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan.split("Generate posexplode")[1]
