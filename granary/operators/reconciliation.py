"""Supply balances adjusted as little as possible until they add up.

Two laws hold afterwards: in every account supply equals domestic use, and each
figure of an area is the sum of that figure over its parts.  Of all adjustments
that keep them, this is the one with the least weighted sum of squares, and it is
exact: areas form a tree, so two passes over its levels solve the whole system.

The pass upwards works out for each area what its account and all accounts below
it say about its figures (a mean and a covariance).  The pass downwards shares
out each area's final figures over its parts, most to those that are least sure.
Rows of a level are independent, and parts are only summed, so an area may have
any number of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.graph import area_ancestry
from granary.session import stage_table

# Domestic use is what the other five figures leave, each with its sign.
FREE = {"production": 1, "exports": -1, "imports": 1, "stocks": -1, "opening_stocks": 1}
ELEMENTS = (*FREE, "domestic_use")
SIGNS = np.array(list(FREE.values()), dtype=np.float64)
ACCOUNT = ["year", "commodity"]

N = len(FREE)
UPPER = np.triu_indices(N)
MEAN = [f"mean_{i}" for i in range(N)]
SPREAD = [f"spread_{i}_{j}" for i, j in zip(*UPPER)]
PARTS = [f"parts_{c}" for c in MEAN + SPREAD]
FINAL = [f"final_{e}" for e in FREE]
SHARE = [f"share_{i}" for i in range(N)]


def area_accounts(balances: DataFrame, areas: DataFrame) -> DataFrame:
    """The complete accounts of the reference areas, one missing figure filled so that supply equals domestic use.

    Accounts with more missing figures are left out, and so are those whose
    missing figure would need more than 64 bits.  Areas of equal name each have
    the account of that name.
    """
    missing = sum(F.col(e).isNull().cast("int") for e in ELEMENTS)
    rest = F.lit(0).cast("bigint")
    for element, sign in (FREE | {"domestic_use": -1}).items():
        value = F.coalesce(F.col(element), F.lit(0))
        rest = F.try_add(rest, value) if sign > 0 else F.try_subtract(rest, value)
    filled = {e: F.coalesce(F.col(e), F.try_subtract(F.lit(0).cast("bigint"), rest) if sign > 0 else rest) for e, sign in (FREE | {"domestic_use": -1}).items()}
    named = areas.select("area_id", "parent_id", F.col("name").alias("country"))
    complete = balances.filter(missing <= 1).select("country", *ACCOUNT, *(column.alias(e) for e, column in filled.items())).dropna(subset=list(ELEMENTS))
    return complete.join(named, "country").drop("country")


def _square(upper: np.ndarray) -> np.ndarray:
    full = np.zeros((len(upper), N, N))
    full[:, UPPER[0], UPPER[1]] = upper
    full[:, UPPER[1], UPPER[0]] = upper
    return full


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve symmetric systems after bringing their diagonals to 1: figures differ by many orders of magnitude."""
    scale = 1 / np.sqrt(np.einsum("nii->ni", matrix))
    return scale[:, :, None] * np.linalg.solve(matrix * scale[:, :, None] * scale[:, None, :], right * scale[:, :, None])


def own_view(figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the free figures, given an account's own six figures and its balance."""
    weight = np.maximum(1.0, np.abs(figures))
    free, spread = figures[:, :N], weight[:, :N]
    signed = spread * SIGNS
    gain = signed / (spread.sum(1) + weight[:, N])[:, None]
    mean = free + gain * (figures[:, N] - free @ SIGNS)[:, None]
    return mean, spread[:, :, None] * np.eye(N) - gain[:, :, None] * signed[:, None, :]


def _by_batch(frame: DataFrame, step: Callable[[Callable[[list[str]], np.ndarray]], np.ndarray], drop: list[str], names: list[str]) -> DataFrame:
    """Replace the columns ``drop`` by double columns ``names``, which ``step`` computes for a batch of rows at a time.

    ``step`` gets a function that reads columns as a matrix, with NaN for NULL.
    """
    kept = [f for f in frame.schema if f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def read(columns: list[str]) -> np.ndarray:
                return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in columns])

            new = step(read) if batch.num_rows else np.empty((0, len(names)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(pa.array(c) for c in new.T)], [*(f.name for f in kept), *names])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), *(f"{n} double" for n in names)])
    return frame.mapInArrow(run, schema)


def _gather(read: Callable[[list[str]], np.ndarray]) -> np.ndarray:
    """What an account and the sum of its parts say together."""
    mean, spread = own_view(read(list(ELEMENTS)))
    parts = read(PARTS)
    has = np.flatnonzero(~np.isnan(parts[:, 0]))
    if len(has):
        own, below = spread[has], _square(parts[has, N:])
        gain = _solve(own + below, np.concatenate([(parts[has, :N] - mean[has])[:, :, None], own], axis=2))
        mean[has] += (own @ gain[:, :, :1])[:, :, 0]
        both = below @ gain[:, :, 1:]
        spread[has] = (both + both.transpose(0, 2, 1)) / 2
    return np.hstack([mean, spread[:, UPPER[0], UPPER[1]]])


def _hand_down(read: Callable[[list[str]], np.ndarray]) -> np.ndarray:
    """An account's final figures, and what each unit of spread of its parts has to take of the difference."""
    spread = _square(read(SPREAD))
    share = np.nan_to_num(read([f"from_{s}" for s in SHARE]))
    final = read(MEAN) + (spread @ share[:, :, None])[:, :, 0]
    parts = read(PARTS)
    has = np.flatnonzero(~np.isnan(parts[:, 0]))
    shares = np.zeros_like(final)
    if len(has):
        shares[has] = _solve(_square(parts[has, N:]), (final[has] - parts[has, :N])[:, :, None])[:, :, 0]
    return np.hstack([final, shares])


def reconcile(accounts: DataFrame, areas: DataFrame) -> DataFrame:
    """Adjusted figures of complete accounts, as from :func:`area_accounts`.

    One row per account and element with ``figure`` and ``adjusted``.  The sum of
    (adjusted - figure)² / max(1, |figure|) is the least that the two laws allow.
    An area without an account for a year and commodity binds none of its parts.
    Areas that enclose each other fail the job.
    """
    above = stage_table(area_ancestry(areas), "area-ancestry")
    if not above.filter("area_id = ancestor_id").isEmpty():
        raise ValueError("some areas enclose each other")
    depths = above.groupBy("area_id").agg(F.max("depth").alias("depth"))
    placed = stage_table(accounts.join(depths, "area_id", "left").fillna({"depth": 0}), "accounts")
    deepest = placed.agg(F.max("depth")).first()[0] or 0

    levels: dict[int, DataFrame] = {}
    for depth in range(deepest, -1, -1):
        level = placed.filter(F.col("depth") == depth)
        if depth < deepest:
            parts = levels[depth + 1].filter("parent_id IS NOT NULL").groupBy(F.col("parent_id").alias("area_id"), *ACCOUNT)
            level = level.join(parts.agg(*(F.sum(c).alias(f"parts_{c}") for c in MEAN + SPREAD)), ["area_id", *ACCOUNT], "left")
        else:
            level = level.select("*", *(F.lit(None).cast("double").alias(c) for c in PARTS))
        levels[depth] = stage_table(_by_batch(level, _gather, [], MEAN + SPREAD), "balances-up")

    done: list[DataFrame] = []
    for depth in range(deepest + 1):
        level = levels[depth]
        if done:
            taken = done[-1].select(F.col("area_id").alias("parent_id"), *ACCOUNT, *(F.col(s).alias(f"from_{s}") for s in SHARE))
            level = level.join(taken, ["parent_id", *ACCOUNT], "left")
        else:
            level = level.select("*", *(F.lit(None).cast("double").alias(f"from_{s}") for s in SHARE))
        used = [*MEAN, *SPREAD, *PARTS, *(f"from_{s}" for s in SHARE)]
        done.append(stage_table(_by_batch(level, _hand_down, used, FINAL + SHARE), "balances-down"))

    final = done[0]
    for level in done[1:]:
        final = final.unionByName(level)
    use = sum(F.col(f"final_{e}") * sign for e, sign in FREE.items())
    final = final.withColumn("final_domestic_use", use)
    cells = F.array(*(F.struct(F.lit(e).alias("element"), F.col(e).alias("figure"), F.col(f"final_{e}").alias("adjusted")) for e in ELEMENTS))
    return final.select("area_id", *ACCOUNT, F.inline(cells))


def largest_imbalance(adjusted: DataFrame, areas: DataFrame) -> float:
    """By how much the adjusted figures miss a law at most; 0 without any account."""
    sign = F.element_at(F.create_map(*(F.lit(x) for pair in (FREE | {"domestic_use": -1}).items() for x in pair)), F.col("element"))
    accounts = adjusted.groupBy("area_id", *ACCOUNT).agg(F.abs(F.sum(F.col("adjusted") * sign)).alias("gap"))
    keys = ["area_id", *ACCOUNT, "element"]
    parts = adjusted.join(areas.select("area_id", "parent_id"), "area_id").filter("parent_id IS NOT NULL")
    sums = parts.groupBy(F.col("parent_id").alias("area_id"), *keys[1:]).agg(F.sum("adjusted").alias("parts"))
    roll_ups = adjusted.join(sums, keys).select(F.abs(F.col("adjusted") - F.col("parts")).alias("gap"))
    return accounts.select("gap").unionByName(roll_ups).agg(F.max("gap")).first()[0] or 0.0
