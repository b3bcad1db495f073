"""Text outputs of the jobs: tab-separated lines, (key,n) tuples and a fixed-width report."""

from granary.sinks.text import write_fixed_width_report, write_tsv, write_tuples

__all__ = ["write_fixed_width_report", "write_tsv", "write_tuples"]
