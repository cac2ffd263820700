"""Row numbering within a few large groups, spread over many tasks.

``row_number()`` over a window partitioned by a low-cardinality key (such as
the season) sends every row of a group to one task: with fifteen seasons, at
most fifteen tasks do all the sorting however large the table.  This module
numbers rows the way a distributed sort does instead:

1. range-partition the rows by (group keys, order keys) and sort each
   partition, so every task holds a contiguous slice of the global order;
2. tag each row with ``monotonically_increasing_id`` (task index in the high
   bits, position within the task in the low bits) and store the tagged rows
   with ``checkpoint()`` so that every later read sees the same tags;
3. count the rows of each group in each task (one small row per task and
   group) and turn the counts into starting offsets with a running sum;
4. join the offsets back and add the row's position within its task.  The
   offsets hold one row per (task, group) that occurs, at most
   tasks + groups - 1, so the planner can broadcast them while they are small.

The order keys must make the order total (ties would be numbered in an
arbitrary but consistent order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.sinks import storage_root

_TASK_SHIFT = 33  # monotonically_increasing_id keeps the task index above bit 33


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``output_col`` = 1..n within each ``partition_cols`` group in ``order_cols`` order."""
    storage_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_last() for c in partition_cols] + [_sort_key(c) for c in order_cols]
    ranged = df.repartitionByRange(num_slices, *keys) if num_slices else df.repartitionByRange(*keys)
    tagged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    task = F.shiftright(F.col("_row_id"), _TASK_SHIFT)
    counts = (
        tagged.select(task.alias("_task"), *partition_cols, "_row_id")
        .groupBy("_task", *partition_cols)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id"))
    )
    before = Window.partitionBy(*partition_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_offset_key_{i}" for i, c in enumerate(partition_cols)}
    offsets = counts.select(
        F.col("_task").alias("_offset_task"),
        *[F.col(c).alias(renamed[c]) for c in partition_cols],
        "_first_id",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    rows = tagged.withColumn("_task", task)
    cond = [rows["_task"] == F.col("_offset_task")] + [rows[c].eqNullSafe(F.col(renamed[c])) for c in partition_cols]
    joined = rows.join(offsets, on=cond, how="inner")
    position = F.col("_offset") + (F.col("_row_id") - F.col("_first_id")) + F.lit(1)
    return joined.withColumn(output_col, position).drop(
        "_row_id", "_task", "_offset_task", "_first_id", "_offset", *renamed.values()
    )
