"""The batch jobs as a user runs them: input lines in, a written output and counts out.

Each job counts the lines it reads with ``DataFrame.observe`` during the
write itself, so no extra pass over the input is needed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from granary.layout import COMMODITIES, FOCUS_COUNTRIES, ROLLUP_NAMES
from granary.operators.accounts import supply_balance_accounts
from granary.operators.estimates import estimate_errors, missing_import_estimates
from granary.operators.frequency import field_counts
from granary.operators.imports import import_rows, sum_by_key, with_total
from granary.operators.panel import current_panel
from granary.operators.reconciliation import area_accounts, largest_imbalance, reconcile
from granary.operators.stocks import focus_stock_rows, stock_changes_from_rows, traced_stock_changes, write_series_by_country
from granary.operators.wide import write_wide_rows
from granary.sinks.text import write_fixed_width_report, write_tsv, write_tuples
from granary.sources.headers import drop_file_headers, drop_first_header


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("lines_read")), obs


def run_field_frequency(lines: DataFrame, output: str, form: str = "tsv") -> dict:
    """Count field values and write them in token order.

    ``form="tsv"`` drops line 0 of every file and writes ``token<TAB>n``;
    ``form="tuples"`` drops only the first line of the whole input and writes
    ``(token,n)``.  Returns ``lines_read``: data lines for ``tsv``, every line
    (the dropped one included) for ``tuples``.
    """
    if form == "tsv":
        data, obs = _observed(drop_file_headers(lines), "field_frequency")
        counts = field_counts(data).orderBy("token")
        write_tsv(counts, ["token", "n"], output)
    elif form == "tuples":
        counted, obs = _observed(lines, "field_frequency_tuples")
        counts = field_counts(drop_first_header(counted, names_from=lines)).orderBy("token")
        write_tuples(counts, "token", "n", output)
    else:
        raise ValueError(f"unknown form {form!r}")
    return {"lines_read": obs.get["lines_read"]}


def run_import_totals(lines: DataFrame, output: str, rollups: tuple[str, ...] = ROLLUP_NAMES) -> dict:
    """Write the fixed-width import report; a malformed import in a kept line fails the job.

    Returns ``lines_read``: every input line, headers and dropped lines included.
    """
    counted, obs = _observed(lines, "import_totals")
    totals = with_total(sum_by_key(import_rows(drop_file_headers(counted), rollups), ["country"]))
    write_fixed_width_report(totals, "country", [*COMMODITIES, "total"], output)
    return {"lines_read": obs.get["lines_read"]}


def run_stock_changes(lines: DataFrame, output: str, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> dict:
    """Write country, year and four stock changes joined by tabs, sorted by country and year."""
    counted, obs = _observed(lines, "stock_changes")
    changes = stock_changes_from_rows(focus_stock_rows(counted, countries)).orderBy("country", "year")
    write_tsv(changes, ["country", "year", *[f"{c}_change" for c in COMMODITIES]], output)
    return {"lines_read": obs.get["lines_read"]}


def run_traced_stock_changes(lines: DataFrame, output: str, table: str, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> dict:
    """Like :func:`run_stock_changes`; also stores every change with its file and line as a Parquet table."""
    counted, obs = _observed(lines, "traced_stock_changes")
    traced_stock_changes(counted, countries).write.mode("errorifexists").parquet(table)
    changes = lines.sparkSession.read.parquet(table).orderBy("country", "year")
    write_tsv(changes, ["country", "year", *[f"{c}_change" for c in COMMODITIES]], output)
    return {"lines_read": obs.get["lines_read"]}


def run_series_by_country(lines: DataFrame, output: str, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> dict:
    """Write the focus records clustered by country, each country's rows together in year order."""
    counted, obs = _observed(lines, "series_by_country")
    write_series_by_country(focus_stock_rows(counted, countries), output)
    return {"lines_read": obs.get["lines_read"]}


def run_wide_load(lines: DataFrame, output: str) -> dict:
    """Write typed rows and the quarantine of the data lines in one pass."""
    counted, obs = _observed(lines, "wide_load")
    write_wide_rows(counted, output)
    return {"lines_read": obs.get["lines_read"]}


def run_current_panel(lines: DataFrame, output: str) -> dict:
    """Write the current panel as a table keyed by (country, year).

    Rows are hash-partitioned on the key and sorted by it inside each file,
    so a later lookup or merge on the key reads one file per key.
    """
    counted, obs = _observed(lines, "current_panel")
    panel = current_panel(counted).repartition("country", "year").sortWithinPartitions("country", "year")
    panel.write.mode("errorifexists").parquet(output)
    return {"lines_read": obs.get["lines_read"]}


def run_import_estimates(lines: DataFrame, output: str) -> dict:
    """Write the panel's imports with their estimates.

    Also returns ``errors``: per commodity the summed error of the estimates and,
    to compare, that of the mean of each area's other years.
    """
    counted, obs = _observed(lines, "import_estimates")
    missing_import_estimates(counted).write.mode("errorifexists").parquet(output)
    errors = estimate_errors(lines.sparkSession.read.parquet(output)).orderBy("commodity")
    return {"lines_read": obs.get["lines_read"], "errors": [row.asDict() for row in errors.collect()]}


def run_balance_reconciliation(lines: DataFrame, areas: DataFrame, output: str) -> dict:
    """Write the adjusted supply balances.

    Returns ``largest_imbalance``: by how much the written figures miss a law at
    most, in tonnes.  It is logged as well.
    """
    counted, obs = _observed(lines, "balance_reconciliation")
    reconcile(area_accounts(supply_balance_accounts(counted), areas), areas).write.mode("errorifexists").parquet(output)
    report = {"lines_read": obs.get["lines_read"], "largest_imbalance": largest_imbalance(lines.sparkSession.read.parquet(output), areas)}
    logging.getLogger(__name__).info("balances reconciled: %s", report)
    return report
