"""granary: Spark-native processing of wide food supply and trade statistics.

The library turns comma-separated export files (one line per area and year,
four commodity blocks of 24 fields, then area, year and a free note) into
token counts, import totals, stock changes, a current panel of the latest
records, data-quality reports and incremental or streaming versions of them.
Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so the same code runs in a test on one machine and on a cluster.
"""

__version__ = "0.1.0"
