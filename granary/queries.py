"""Named queries over a delivery folder.

Each function takes a SparkSession and a folder holding the Parquet tables
``sheet_lines``, ``sheet_files``, ``areas`` and ``field_layout``, and returns
a DataFrame.  They are thin compositions of the operators; use the operators
directly to run the same logic on other inputs (raw text files, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators import accounts, breaks, deliveries, estimates, facts, faults, frequency, graph, history, imports, panel, prices, quality, stocks, wide
from granary.session import scratch_path, stage_table
from granary.sources.headers import drop_file_headers, drop_first_header
from granary.sources.tables import read_areas, read_field_layout, read_sheet_files, read_sheet_lines
from granary.streaming import retractions


# Session setting: "true" deals the lines over all cores first, for folders that hold them as one or a few row groups.
SPREAD_LINES = "spark.granary.spreadLines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_sheet_lines(spark, folder, spread=spark.conf.get(SPREAD_LINES, "false") == "true")


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    """The current panel, staged once: queries that use it in several branches parse the lines once."""
    return stage_table(panel.current_panel(_lines(spark, folder)), "current-panel")


# Token counts ---------------------------------------------------------------

def field_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each trimmed field value occurs across the data lines, by token."""
    return frequency.field_frequency(_lines(spark, folder))


def field_frequency_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts with only the first line of the whole input dropped."""
    return frequency.field_frequency_first_header(_lines(spark, folder))


def field_frequency_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts kept apart by column position."""
    return frequency.field_frequency_by_position(_lines(spark, folder))


def most_frequent_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent field values with their competition rank."""
    return frequency.most_frequent_fields(_lines(spark, folder), 100)


def approx_frequent_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field values making up at least one in a thousand of all fields."""
    return frequency.approx_frequent_fields(_lines(spark, folder), 0.001)


def approx_distinct_fields_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raw values per field position."""
    return frequency.approx_distinct_fields_by_position(_lines(spark, folder))


# Import totals --------------------------------------------------------------

def import_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept data lines with their four parsed imports."""
    return imports.import_rows(drop_file_headers(_lines(spark, folder)))


def import_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Import totals per area without the six roll-up rows, ordered by area."""
    return imports.import_totals(_lines(spark, folder))


def import_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Import totals per area and year."""
    return imports.import_totals_by_year(_lines(spark, folder))


def import_totals_by_continent_year(spark: SparkSession, folder: str) -> DataFrame:
    """Import totals per continent and year."""
    return imports.import_totals_by_continent_year(_lines(spark, folder), read_areas(spark, folder))


def import_totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Import totals per sending office and area, each file counted once."""
    return imports.import_totals_by_source(_lines(spark, folder), read_sheet_files(spark, folder))


def effective_import_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Import totals over files no later revision supersedes."""
    return imports.effective_import_totals(_lines(spark, folder), read_sheet_files(spark, folder))


def approx_import_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-line imports per commodity."""
    return imports.import_quantiles(_lines(spark, folder))


# Stock series ---------------------------------------------------------------

def focus_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept focus-country lines with parsed year and stock levels."""
    return stocks.focus_stock_rows(_lines(spark, folder))


def stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Record-to-record stock changes of the five focus countries."""
    return stocks.stock_changes(_lines(spark, folder))


def yearly_stock_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each focus series as one list in year order."""
    return stocks.yearly_stock_series(_lines(spark, folder))


def consecutive_stock_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each focus record beside the record before it."""
    return stocks.consecutive_stock_pairs(_lines(spark, folder))


def stock_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Net stock change of each focus series from first to last record."""
    return stocks.stock_change_summary(_lines(spark, folder))


def largest_stock_drops(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest stock falls per commodity."""
    return stocks.largest_stock_drops(_lines(spark, folder), 20)


def stock_changes_all_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Record-to-record stock changes for every area on the typed rows."""
    return stocks.stock_changes_all_countries(_lines(spark, folder))


def series_by_country_files(spark: SparkSession, folder: str) -> DataFrame:
    """Focus records clustered by country, each country's rows together in year order."""
    return stocks.cluster_series(stocks.focus_stock_rows(_lines(spark, folder)))


# Lines and headers ----------------------------------------------------------

def input_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """All lines, files and data lines."""
    return quality.input_record_count(_lines(spark, folder))


def lines_without_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every line except the first of each file."""
    return drop_file_headers(_lines(spark, folder)).select("line_id", "file_name", "line_no", "text")


def lines_without_first_header(spark: SparkSession, folder: str) -> DataFrame:
    """Every line except the first line of the first file."""
    return drop_first_header(_lines(spark, folder)).select("line_id", "file_name", "line_no", "text")


def wide_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The ten named fields of each data line as text."""
    return wide.wide_fields(_lines(spark, folder))


def load_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid data lines as typed rows."""
    return wide.load_wide_rows(_lines(spark, folder))


def recover_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that the typed load rejects, repaired where their faults are known."""
    return wide.recover_quarantined_lines(_lines(spark, folder))


def long_format_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Commodity blocks unpivoted to one row per non-empty field."""
    return wide.long_format_balances(_lines(spark, folder), read_field_layout(spark, folder))


def harmonised_balance_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The figures of the latest line per reference area and year, written by year and read back."""
    out = scratch_path(spark, "balance-facts")
    facts.write_balance_facts(_lines(spark, folder), read_areas(spark, folder), read_field_layout(spark, folder), out)
    return facts.read_balance_facts(spark, out)


# Current panel --------------------------------------------------------------

def current_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid record per area and year."""
    return panel.current_panel(_lines(spark, folder))


def import_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Import change to the previous reported year on the panel."""
    return panel.import_changes(_panel(spark, folder))


def stock_changes_by_calendar_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stock change against exactly the previous calendar year on the panel."""
    return panel.stock_changes_by_calendar_year(_panel(spark, folder))


def cumulative_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Running import totals over each area's reported years."""
    return panel.cumulative_imports(_panel(spark, folder))


def stock_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Three-record moving average of stocks."""
    return panel.stock_moving_average(_panel(spark, folder), 3)


def stock_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks with missing years filled by straight lines."""
    return panel.stock_gap_fill(_panel(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Value changes between successive received versions of each area and year."""
    return panel.revision_history(_lines(spark, folder))


def duplicate_country_years(spark: SparkSession, folder: str) -> DataFrame:
    """Area-year keys reported more than once and whether the repeats agree."""
    return panel.duplicate_country_years(wide.load_wide_rows(_lines(spark, folder)))


def supply_balance_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Supply, unexplained residual, import dependency and self-sufficiency per area, year and commodity."""
    return accounts.supply_balance_accounts(_lines(spark, folder))


def delivery_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each delivered file was new, changed the panel, confirmed it or was rejected."""
    return deliveries.delivery_effects(_lines(spark, folder))


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sending offices' imports agree, per commodity and pair of offices."""
    return deliveries.source_agreement(_lines(spark, folder), read_sheet_files(spark, folder))


def year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Span of years per area and the years missing inside it."""
    return panel.year_gaps(wide.load_wide_rows(_lines(spark, folder)))


# Quality --------------------------------------------------------------------

def field_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per number of comma-separated fields."""
    return quality.field_count_histogram(_lines(spark, folder))


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings of the area field with trimmed form and line count."""
    return quality.country_name_variants(_lines(spark, folder))


def measure_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Import, stock and year cells the parsing rules reject."""
    return quality.measure_parse_errors(_lines(spark, folder))


def manifest_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against received data-line counts per file."""
    return quality.manifest_line_check(_lines(spark, folder), read_sheet_files(spark, folder))


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """First line of every file against the layout's field names."""
    return quality.header_check(_lines(spark, folder), read_field_layout(spark, folder))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data-line texts that occur more than once."""
    return quality.exact_duplicate_lines(_lines(spark, folder))


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, emptiness, integer-likeness and distinct values per position."""
    return quality.field_profile(_lines(spark, folder))


def area_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Raw area spellings matched to the area list."""
    return quality.area_name_resolution(_lines(spark, folder), read_areas(spark, folder))


def file_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Publication-to-arrival delay per manifest entry."""
    return quality.file_arrival_delays(read_sheet_files(spark, folder))


# Graphs ---------------------------------------------------------------------

def area_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every enclosing area of every area."""
    return graph.area_ancestry(read_areas(spark, folder))


def supersession_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every earlier file each delivered file replaces."""
    return graph.supersession_chains(read_sheet_files(spark, folder))


# Analytics ------------------------------------------------------------------


def missing_import_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's imports with an estimate for each, learned from the line's other figures."""
    return estimates.missing_import_estimates(_lines(spark, folder))


def producer_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Chained producer price index of each commodity and of all together, over all countries."""
    return prices.producer_price_index(_lines(spark, folder), read_areas(spark, folder))


def series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of years in which an area's stocks keep their level, and the shifts between them."""
    return breaks.series_breaks(panel.current_panel(_lines(spark, folder)))


def fault_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Faults that occur together on a line, overall and per sending office."""
    return faults.fault_patterns(_lines(spark, folder), read_sheet_files(spark, folder), read_field_layout(spark, folder))


def reconciled_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Supply balances adjusted until every account balances and every area equals the sum of its parts."""
    from granary.plans.jobs import run_balance_reconciliation

    out = scratch_path(spark, "reconciled-balances")
    run_balance_reconciliation(_lines(spark, folder), read_areas(spark, folder), out)
    return spark.read.parquet(out)


# Incremental merges --------------------------------------------------------

def incremental_import_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Import totals merged file batch by file batch into a new stored state."""
    from granary.streaming import incremental

    state = scratch_path(spark, "incremental-import-totals")
    incremental.incremental_import_totals(spark, _lines(spark, folder), state, period="year")
    return incremental.read_import_totals(spark, state)


def current_panel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current panel merged file batch by file batch into a new stored state."""
    from granary.streaming import incremental

    state = scratch_path(spark, "current-panel-upsert")
    incremental.current_panel_upsert(spark, _lines(spark, folder), state, period="year")
    return incremental.read_panel(spark, state)


# Written outputs read back -------------------------------------------------

def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import functions as F

    return spark.read.text(path).select(F.col("value").alias("line"))


def stock_changes_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The stock-change job's tab-separated output, written and read back as lines."""
    from granary.plans.jobs import run_stock_changes

    out = scratch_path(spark, "stock-changes-tsv")
    run_stock_changes(_lines(spark, folder), out)
    return _written_lines(spark, out)


def field_frequency_tuple_text(spark: SparkSession, folder: str) -> DataFrame:
    """The tuple form of the token counts, written and read back as lines."""
    from granary.plans.jobs import run_field_frequency

    out = scratch_path(spark, "field-frequency-tuples")
    run_field_frequency(_lines(spark, folder), out, form="tuples")
    return _written_lines(spark, out)


def import_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed-width import report, written as one file and read back as lines."""
    from granary.plans.jobs import run_import_totals

    out = scratch_path(spark, "import-report")
    run_import_totals(_lines(spark, folder), out)
    return _written_lines(spark, out)


# History and corrections --------------------------------------------------------

def panel_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history of the current panel: each record with the time during which it stood."""
    path = scratch_path(spark, "panel-history")
    history.write_panel_history(_lines(spark, folder), path)
    return history.read_panel_history(spark, path)


def retracted_import_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Import totals at each month's end, without the files withdrawn by then, where they changed."""
    state = scratch_path(spark, "retracted-totals")
    retractions.update_totals(spark, _lines(spark, folder), read_sheet_files(spark, folder), state)
    return retractions.read_totals(spark, state)
