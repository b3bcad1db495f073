"""Estimates for missing imports, learned from the other figures of a line and the area's other years.

Imports are regressed on whatever figures a line has, with one linear model per
commodity and set of known figures.  Models come from sums that Spark gathers in
one pass; the driver only solves small systems, whose number doesn't depend on
the data.

No estimate knows its own answer.  Even years are estimated by models of odd
years and the other way round, so neither a cell nor another version of its line
(which has the same year) is behind its model.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.accounts import supply_balance_accounts
from granary.session import stage_table

# What a model may use; ``usual`` is the area's mean imports of the commodity in other years.
FIGURES = ("production", "exports", "domestic_use", "stocks", "usual")
TERMS = ("one", *FIGURES)


def _with_terms(cells: DataFrame, usual: str) -> DataFrame:
    """Add ``known`` (a bit per figure that is not null) and ``terms`` (1 and the figures, null as 0)."""
    figures = [F.col(usual if name == "usual" else name).cast("double") for name in FIGURES]
    known = sum((F.when(x.isNotNull(), 1 << i).otherwise(0) for i, x in enumerate(figures)), F.lit(0))
    return cells.withColumns({"known": known, "terms": F.array(F.lit(1.0), *(F.coalesce(x, F.lit(0.0)) for x in figures))})


def learn_models(cells: DataFrame) -> dict[tuple[str, int, int], list[float]]:
    """The weight of each term, by commodity, parity of the training years and known figures.

    A model learns from all cells that have its figures, whatever else they have.
    """
    known = _with_terms(cells.filter("imports IS NOT NULL"), "usual_same_parity")
    # Large areas have large errors; this weight keeps them from deciding alone.
    size = F.greatest(F.lit(1.0), F.array_max(F.transform("terms", F.abs)))
    values = [*(F.col("terms")[i] for i in range(len(TERMS))), F.col("imports").cast("double")]
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    sums = known.groupBy("commodity", "parity", "known").agg(*(F.sum(values[i] * values[j] / size).alias(f"s{i}_{j}") for i, j in pairs))

    moments: dict[tuple[str, int], dict[int, np.ndarray]] = defaultdict(dict)
    for row in sums.collect():  # at most a row per commodity, parity and set of figures
        square = np.zeros((len(values), len(values)))
        for i, j in pairs:
            square[i, j] = square[j, i] = row[f"s{i}_{j}"]
        moments[row.commodity, row.parity][row.known] = square

    models = {}
    for (commodity, parity), found in moments.items():
        for figures in range(1 << len(FIGURES)):
            square = sum((m for known, m in found.items() if known & figures == figures), np.zeros((len(values), len(values))))
            used = [0, *(i + 1 for i in range(len(FIGURES)) if figures >> i & 1)]
            scale = np.sqrt(np.maximum(np.diag(square)[used], 1e-12))
            system = square[np.ix_(used, used)] / np.outer(scale, scale) + 1e-9 * np.eye(len(used))
            weights = np.zeros(len(TERMS))
            weights[used] = np.linalg.solve(system, square[used, -1] / scale) / scale
            models[commodity, parity, figures] = weights.tolist()
    return models


def estimate_imports(accounts: DataFrame) -> DataFrame:
    """Known imports and an estimate for every area, year and commodity.

    ``accounts`` has a row for each of them with imports, production, exports,
    domestic_use and stocks, all of which may be null.  An estimate is never
    null or negative; without any known imports to learn from it is 0.
    """
    cells = accounts.select("country", "year", "commodity", "imports", *[f for f in FIGURES if f != "usual"], F.pmod("year", F.lit(2)).alias("parity"))

    def usual(*keys: str):
        others = Window.partitionBy("country", "commodity", *keys)  # one row per year
        total, count = F.sum(F.col("imports").cast("double")).over(others), F.count("imports").over(others)
        return F.try_divide(total - F.coalesce("imports", F.lit(0)), count - F.col("imports").isNotNull().cast("int"))

    cells = stage_table(cells.withColumns({"usual": usual(), "usual_same_parity": usual("parity")}), "import-cells")
    models = [(c, 1 - parity, known, weights) for (c, parity, known), weights in learn_models(cells).items()]
    models = cells.sparkSession.createDataFrame(models, "commodity string, parity int, known int, weights array<double>")
    estimate = F.aggregate(F.zip_with("terms", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    # The number of models is fixed, so they can always be broadcast.
    return _with_terms(cells, "usual").join(F.broadcast(models), ["commodity", "parity", "known"], "left").select(
        "country", "year", "commodity", "imports", F.greatest(F.lit(0.0), F.coalesce(estimate, F.lit(0.0))).alias("estimate")
    )


def missing_import_estimates(lines: DataFrame) -> DataFrame:
    """Imports of the current panel, each with an estimate that fills it where it is missing."""
    return estimate_imports(supply_balance_accounts(lines))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Per commodity, the summed error of the estimates and that of the mean of the area's other years.

    Over known imports whose area has known imports of the commodity in other years.
    """
    others = Window.partitionBy("country", "commodity")
    mean = F.try_divide(F.sum(F.col("imports").cast("double")).over(others) - F.col("imports"), F.count("imports").over(others) - 1)
    return estimates.withColumn("mean", mean).filter("imports IS NOT NULL AND mean IS NOT NULL").groupBy("commodity").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(F.abs(F.col("estimate") - F.col("imports"))).alias("estimate_error"),
        F.sum(F.abs(F.col("mean") - F.col("imports"))).alias("mean_error"),
    )
