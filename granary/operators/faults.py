"""Which cells of a line go wrong together, and in whose files.

A line has nine cells that can be at fault, so its faults are one of 512 sets.
Lines are counted per set first; every smaller set is then counted from these
few counts, not from the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.fields import split_once
from granary.layout import IMPORT_POS, POSITIONAL_FIELDS, STOCK_POS, YEAR_POS
from granary.operators.quality import MEASURE_PARSE_ERRORS_SQL, parse_checks
from granary.session import stage_table
from granary.sources.headers import drop_file_headers

# Positions that can be at fault, in the order of their bits.
POSITIONS = sorted([*IMPORT_POS.values(), *STOCK_POS.values(), YEAR_POS])


def fault_patterns(lines: DataFrame, files: DataFrame, layout: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Sets of faults that at least ``least_share`` of all data lines carry, with their lift.

    Over all lines (``source`` NULL) sets of two or more faults, and per source
    sets of one or more.  A line with further faults counts as well.  ``lift`` is
    the number of lines over what chance alone would give.  A file listed more
    than once belongs to its least source; an unlisted one counts only overall.
    """
    names = {r.position: r.name for r in layout.filter(F.col("position").isin(POSITIONS)).select("position", "name").collect()}
    data = split_once(drop_file_headers(lines).select("file_name", "text"), max_fields=POSITIONAL_FIELDS)
    at_fault = sum(F.when(ok, 0).otherwise(1 << POSITIONS.index(position)) for position, _, _, ok in parse_checks("_f"))
    per_file = data.select("file_name", at_fault.alias("faults")).groupBy("file_name", "faults").agg(F.count(F.lit(1)).alias("n"))
    sources = files.groupBy("file_name").agg(F.min("source").alias("source"))
    counted = per_file.join(sources, "file_name", "left").groupBy("source", "faults").agg(F.sum("n").alias("n"))

    subsets = F.explode(F.sequence(F.lit(0), F.lit((1 << len(POSITIONS)) - 1))).alias("subset")
    within = counted.select("source", "faults", "n", subsets).filter(F.col("faults").bitwiseAND(F.col("subset")) == F.col("subset"))
    by_source = within.filter("source IS NOT NULL").groupBy("source", "subset").agg(F.sum("n").alias("n_lines"))
    overall = within.groupBy("subset").agg(F.sum("n").alias("n_lines")).select(F.lit(None).cast("string").alias("source"), "subset", "n_lines")
    sets = stage_table(overall.unionByName(by_source).withColumn("size", F.bit_count("subset")), "fault-sets")

    # One total and nine single faults.
    alone = {r.subset: r.n_lines for r in sets.filter("source IS NULL AND size <= 1").collect()}
    total = alone.get(0, 0)
    has = [F.col("subset").bitwiseAND(F.lit(1 << i)) != 0 for i in range(len(POSITIONS))]
    expected = F.lit(float(total))
    for i, present in enumerate(has):
        expected = expected * F.when(present, F.lit(alone.get(1 << i, 0) / max(total, 1))).otherwise(1.0)
    source_lines = sets.filter("size = 0 AND source IS NOT NULL").select("source", F.col("n_lines").alias("source_lines"))
    source_share = F.coalesce(F.col("source_lines") / F.lit(max(total, 1)), F.lit(1.0))
    named = F.array_compact(F.array(*(F.when(present, F.lit(names.get(p))) for present, p in zip(has, POSITIONS))))
    return (
        sets.filter((F.col("n_lines") >= least_share * total) & (F.col("size") >= F.when(F.col("source").isNull(), 2).otherwise(1)))
        .join(source_lines, "source", "left")
        .select("source", named.alias("faults"), "n_lines", (F.col("n_lines") / (expected * source_share)).alias("lift"))
    )


# Equivalent DuckDB SQL, used to test the query: every set of faults counted on the lines themselves.
FAULT_PATTERNS_SQL = f"""
WITH wrong AS (SELECT line_id, bit_or(1 << (list_position({POSITIONS}, position) - 1)) AS faults FROM ({MEASURE_PARSE_ERRORS_SQL}) GROUP BY 1),
data AS (SELECT coalesce(w.faults, 0) AS faults, (SELECT min(source) FROM sheet_files f WHERE f.file_name = l.file_name) AS source
         FROM sheet_lines l LEFT JOIN wrong w USING (line_id) WHERE l.line_no <> 0),
total AS (SELECT count(*) AS n FROM data),
share AS (SELECT b, count(*) FILTER (WHERE faults & (1 << b) <> 0) / count(*) AS share FROM data, range({len(POSITIONS)}) t(b) GROUP BY b),
sets AS (SELECT s, (SELECT product(share) FROM share WHERE s & (1 << b) <> 0) AS chance,
                (SELECT list(name ORDER BY position) FROM field_layout
                 WHERE list_contains({POSITIONS}, position) AND s & (1 << (list_position({POSITIONS}, position) - 1)) <> 0) AS faults
         FROM range(1, {1 << len(POSITIONS)}) t(s)),
found AS (SELECT NULL AS source, s, count(*) AS k, 1.0::DOUBLE AS part FROM data, range(1, {1 << len(POSITIONS)}) t(s)
          WHERE faults & s = s AND bit_count(s) >= 2 GROUP BY s
          UNION ALL
          SELECT source, s, count(*), (SELECT count(*) FROM data d WHERE d.source = data.source) / (SELECT n FROM total)
          FROM data, range(1, {1 << len(POSITIONS)}) t(s) WHERE faults & s = s AND source IS NOT NULL GROUP BY source, s)
SELECT source, sets.faults, k AS n_lines, k / (n * chance * part) AS lift FROM found JOIN sets USING (s), total WHERE k * 1000 >= n
"""
