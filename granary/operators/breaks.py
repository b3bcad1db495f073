"""Years in which a stock series jumps to another level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.layout import COMMODITIES

PENALTY = 3.0


def cut_series(values: list[int], penalty: float = PENALTY) -> list[int]:
    """Where the runs of a series start, so that its cost is least.

    The cost is the squared distance of each value from the mean of its run, and
    for each cut ``penalty`` times ln(n) times the variance of the series.  Of
    equal costs the fewest cuts win, then the earliest.
    """
    n = len(values)
    mean = sum(values) // n
    x = np.array([v - mean for v in values], dtype=np.float64)  # whole numbers first, so that large values keep their differences
    variance = x.var()
    if variance == 0:
        return [0]
    x = (x - x.mean()) / math.sqrt(variance)
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    per_cut = penalty * math.log(n)
    equal = 1e-12 * n
    best, cuts, following = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        run = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        cost = np.maximum(run, 0) + best[ends] + per_cut * (ends < n)
        count = cuts[ends] + (ends < n)
        least = np.flatnonzero(cost <= cost.min() + equal)
        chosen = least[np.argmin(count[least])]
        best[start], cuts[start], following[start] = cost[chosen], count[chosen], ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def series_breaks(panel: DataFrame) -> DataFrame:
    """The runs of each area's and commodity's stock series, cut where its level shifts.

    A series is the reported stocks in year order; missing years are stepped over.
    ``shift`` is the change of the mean from the run before, NULL for the first.
    """

    def runs(series: pd.DataFrame) -> pd.DataFrame:  # one row per year of one area
        series = series.sort_values("year")
        years, stocks = series["year"].tolist(), series["stocks"].tolist()
        starts = cut_series(stocks)
        ends = [*starts[1:], len(stocks)]
        means = [sum(stocks[a:b]) / (b - a) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "country": series["country"].iloc[0],
            "commodity": series["commodity"].iloc[0],
            "first_year": [years[a] for a in starts],
            "last_year": [years[b - 1] for b in ends],
            "n_years": [b - a for a, b in zip(starts, ends)],
            "mean_stocks": means,
            "shift": [None, *(b - a for a, b in zip(means, means[1:]))],
        })

    cells = F.array(*(F.struct(F.lit(c).alias("commodity"), F.col(f"{c}_stocks").alias("stocks")) for c in COMMODITIES))
    stocks = panel.select("country", "year", F.inline(cells)).filter("stocks IS NOT NULL")
    return stocks.groupBy("country", "commodity").applyInPandas(
        runs, "country string, commodity string, first_year int, last_year int, n_years bigint, mean_stocks double, shift double"
    )
