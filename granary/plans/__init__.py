"""End-to-end jobs: read lines, compute, write the output, report counts."""

from granary.plans.jobs import (
    run_current_panel,
    run_field_frequency,
    run_import_totals,
    run_stock_changes,
    run_series_by_country,
    run_wide_load,
)

__all__ = [
    "run_current_panel",
    "run_field_frequency",
    "run_import_totals",
    "run_series_by_country",
    "run_stock_changes",
    "run_wide_load",
]
