"""Ordered series: pair each row with the row before it in its group.

Two plans give the same answer:

* ``window``: ``lag`` over ``Window.partitionBy(group).orderBy(order)``.
  Right for groups of bounded size, such as one area's years in the panel.
* ``range``: for series over raw lines, where one area may hold a large share
  of all rows.  Rows are range-partitioned on (group, order), so a hot group
  is cut into many evenly sized tasks; each task walks its sorted rows in
  Arrow batches and takes the predecessor from the row before it.  The first
  row of a task takes its predecessor from the last row of the previous
  non-empty task, found in a table with one row per task (its size is bounded
  by the partition count, so it is always safe to broadcast).  The staged rows
  are written as Parquet to the shared checkpoint folder, so both uses read
  the same result and the tail lookup reads only a few columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.session import stage_table


def _window_previous(df: DataFrame, group: list[str], order: list[str], carry: list[str]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn("_has_prev", F.row_number().over(w) > 1)
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def _arrow_walker(group: list[str], carry: list[str]):
    keys = list(dict.fromkeys(group + carry))

    def walk(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last: dict | None = None
        pending = None

        def finish(batch, tail_at_end):
            n = batch.num_rows
            tail = np.zeros(n, dtype=bool)
            if tail_at_end:
                tail[-1] = True
            return batch.append_column("_tail", pa.array(tail))

        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            shifted = {}
            for c in keys:
                arr = b.column(c)
                head = pa.array([None if last is None else last[c]], type=arr.type)
                shifted[c] = pa.concat_arrays([head, arr.slice(0, n - 1)])
            same = pa.array(np.ones(n, dtype=bool))
            for c in group:
                cur, prev = b.column(c), shifted[c]
                eq = pc.fill_null(pc.equal(cur, prev), False)
                both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
                same = pc.and_(same, pc.or_(eq, both_null))
            first = np.zeros(n, dtype=bool)
            if last is None:
                first[0] = True
                same = pa.array(np.concatenate([[False], same.to_numpy(zero_copy_only=False)[1:]]))
            out = b.append_column("_pid", pa.array(np.full(n, pid, dtype=np.int32)))
            out = out.append_column("_first", pa.array(first))
            out = out.append_column("_has_prev", same)
            for c in carry:
                out = out.append_column(f"prev_{c}", pc.if_else(same, shifted[c], pa.nulls(n, type=shifted[c].type)))
            last = {c: b.column(c)[n - 1].as_py() for c in keys}
            if pending is not None:
                yield finish(pending, False)
            pending = out
        if pending is not None:
            yield finish(pending, True)

    return walk


def stage_ordered(df: DataFrame, group: list[str], order: list[str], carry: list[str],
                  num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort the rows, pair them within each task, and store the result.

    Adds ``_pid`` (task), ``_first`` (first row of its task), ``_has_prev``,
    ``prev_<c>`` and ``_tail`` (last row of its task).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*group, *order]
    staged_schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_first", T.BooleanType()),
            T.StructField("_has_prev", T.BooleanType()),
        ]
        + [T.StructField(f"prev_{c}", df.schema[c].dataType, True) for c in carry]
        + [T.StructField("_tail", T.BooleanType())]
    )
    # Range partitioning samples its input first; from a stored copy, so the lines behind it are parsed once.
    ordered = stage_table(df, "series-rows").repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    return stage_table(ordered.mapInArrow(_arrow_walker(group, carry), staged_schema), "ordered-series")


def _range_previous(df: DataFrame, group: list[str], order: list[str], carry: list[str],
                    num_partitions: int | None) -> DataFrame:
    staged = stage_ordered(df, group, order, carry, num_partitions)

    keys = list(dict.fromkeys(group + carry))
    tails = staged.filter("_tail").select("_pid", *[F.col(c).alias(f"_t_{c}") for c in keys])
    # One row per non-empty task: the last row of the task before it.
    by_task = Window.orderBy("_pid")
    bounds = tails.select(
        "_pid",
        F.lag(F.lit(True)).over(by_task).alias("_t_exists"),
        *[F.lag(f"_t_{c}").over(by_task).alias(f"_t_{c}") for c in keys],
    )
    joined = staged.join(F.broadcast(bounds), "_pid", "left")
    same_tail = F.coalesce(F.col("_t_exists"), F.lit(False))
    for c in group:
        same_tail = same_tail & F.col(f"_t_{c}").eqNullSafe(F.col(c))
    has_prev = F.when(F.col("_first"), same_tail).otherwise(F.col("_has_prev"))
    cols = [F.col(f.name) for f in df.schema.fields] + [has_prev.alias("_has_prev")]
    for c in carry:
        cols.append(
            F.when(F.col("_first"), F.when(same_tail, F.col(f"_t_{c}")))
            .otherwise(F.col(f"prev_{c}"))
            .alias(f"prev_{c}")
        )
    return joined.select(*cols)


def previous_in_order(df: DataFrame, group: list[str], order: list[str], carry: list[str],
                      method: str = "range", num_partitions: int | None = None) -> DataFrame:
    """Add ``_has_prev`` and ``prev_<c>`` for each carried column.

    The predecessor of a row is the row just before it when the rows of its
    group are sorted by ``order`` (ascending, NULLs first).  ``order`` should
    end in a unique column so the result does not depend on the plan.
    """
    if method == "window":
        return _window_previous(df, group, order, carry)
    if method == "range":
        return _range_previous(df, group, order, carry, num_partitions)
    raise ValueError(f"unknown method {method!r}")
