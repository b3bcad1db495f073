"""Command line for the batch jobs, for ``spark-submit`` or ``python -m``.

    spark-submit granary/plans/cli.py import_totals <input> <output>
    python -m granary.plans.cli field_frequency <input> <output> [--table]

``<input>`` is a file, folder or glob of raw export text files, or with
``--table`` a Parquet line table (line_id, file_name, line_no, received_at,
text).  The output folder must not exist.  The job's counts and its elapsed
seconds are printed as one JSON line.  The master and resources come from
``spark-submit``; the library never sets them.
"""

from __future__ import annotations

import argparse
import json
import sys
import time
from pathlib import Path

from pyspark.sql import SparkSession

JOB_NAMES = (
    "current_panel",
    "field_frequency",
    "field_frequency_tuples",
    "import_estimates",
    "import_totals",
    "series_by_country",
    "stock_changes",
    "wide_load",
)


def _jobs() -> dict:
    if __package__ in (None, ""):
        # Run as a script (spark-submit granary/plans/cli.py): make the package importable.
        sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
    from granary.plans import jobs

    return {
        "field_frequency": lambda lines, out: jobs.run_field_frequency(lines, out, form="tsv"),
        "field_frequency_tuples": lambda lines, out: jobs.run_field_frequency(lines, out, form="tuples"),
        "import_totals": jobs.run_import_totals,
        "stock_changes": jobs.run_stock_changes,
        "series_by_country": jobs.run_series_by_country,
        "wide_load": jobs.run_wide_load,
        "current_panel": jobs.run_current_panel,
        "import_estimates": jobs.run_import_estimates,
    }


def main(argv: list[str] | None = None) -> dict:
    run = _jobs()
    from granary.sources.text import read_text_lines

    parser = argparse.ArgumentParser(prog="granary", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--table", action="store_true", help="input is a Parquet line table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"granary-{args.job}").getOrCreate()
    start = time.perf_counter()
    lines = spark.read.parquet(args.input) if args.table else read_text_lines(spark, args.input)
    report = run[args.job](lines, args.output)
    report["seconds"] = round(time.perf_counter() - start, 3)
    report["lines_per_second"] = round(report["lines_read"] / report["seconds"], 1) if report["seconds"] else None
    report["job"] = args.job
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
