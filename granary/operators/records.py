"""Generic record operators: positional projection, keyed records, counts, series and deltas.

The jobs hard-code positions, keys and measures; these take them as
parameters so the same steps work on any wide comma-separated layout or on a
typed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from granary.functions.fields import field_at, split_once, strict_field
from granary.operators.series import previous_in_order


def project_by_position(lines: DataFrame, positions: dict[str, int], keep: tuple[str, ...] = ("line_id",),
                        strict: bool = False, text_col: str = "text") -> DataFrame:
    """Pick named fields of each line by 0-based position, as text.

    With ``strict`` a line too short for a position fails the job; otherwise
    the field is NULL.
    """
    pick = strict_field if strict else field_at
    split = split_once(lines.select(*keep, text_col), text_col)
    return split.select(*keep, *[pick("_f", p).alias(name) for name, p in positions.items()])


def project_keyed_record(df: DataFrame, keys: list[str], measures: list[str], nest: bool = False) -> DataFrame:
    """Shape rows into a key and a record of measures, flat or as two structs ``key`` and ``record``."""
    if nest:
        return df.select(F.struct(*keys).alias("key"), F.struct(*measures).alias("record"))
    return df.select(*keys, *measures)


def count_records(df: DataFrame, name: str = "n_records") -> DataFrame:
    """One row: the number of rows of the input, in a pass of its own."""
    return df.agg(F.count(F.lit(1)).alias(name))


def observe_count(df: DataFrame, name: str = "records") -> tuple[DataFrame, Observation]:
    """Count rows while a later action runs, with no extra pass: ``obs.get["n"]`` after the action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def collect_sorted_series(df: DataFrame, key: list[str], order: list[str], values: list[str],
                          name: str = "series") -> DataFrame:
    """One row per key with its records as a list of structs sorted by ``order`` then ``values``.

    The list of one key is held in one row; use :func:`period_delta` or
    :func:`granary.operators.series.previous_in_order` for series too large
    for one task.
    """
    fields = list(dict.fromkeys([*order, *values]))
    return df.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def period_delta(df: DataFrame, group: list[str], order: list[str], measures: list[str],
                 first: str = "zero", method: str = "range") -> DataFrame:
    """Each measure minus the previous record's in its group (``<m>_change``).

    ``first="zero"`` gives 0 for a group's first record, ``"null"`` gives
    NULL.  A NULL level gives a NULL change.  ``order`` should end in a
    unique column for a repeatable result.
    """
    paired = previous_in_order(df, group, order, measures, method=method)
    first_value: Column = F.lit(0).cast("bigint") if first == "zero" else F.lit(None).cast("bigint")
    others = [c for c in df.columns if c not in measures]
    return paired.select(
        *others,
        *[F.when(F.col("_has_prev"), F.col(m) - F.col(f"prev_{m}")).otherwise(first_value).alias(f"{m}_change")
          for m in measures],
    )


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort, strings in UTF-8 byte order (range-partitioned, so it scales)."""
    return df.orderBy(*keys)


def sort_within_groups(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Each group's rows together in one partition, in ``order``, with no global sort."""
    return df.repartition(*group).sortWithinPartitions(*group, *order)
