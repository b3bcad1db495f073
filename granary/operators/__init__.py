"""DataFrame-to-DataFrame operators, grouped by subject.

frequency  field value counts, by position, top-k, approximate views
imports    roll-up filter, import parsing, totals by area, year, source, live files
stocks     focus-country stock records, series, pairs, changes, summaries
series     pairing each row with its predecessor, skew-safe
records    generic positional projection, keyed records, counts, deltas, sorts
wide       typed loading with a quarantine, named fields, long format
panel      the current panel and windows over it, revisions, duplicates, gaps
rollups    world shares, continent and district sums, reconciliation, raking
quality    line, header, manifest and name checks
graph      reachability over parent and revision links
analytics  trends, forecasts, clusters, anomaly scores
"""
