"""Running state as of every batch: carry each key's latest value forward.

A running count emits *every* key seen so far after each batch, changed or not.  Stored as
"changes" (one row per key and batch where the key's value changed), the state as of batch B
is the latest change at or before B.  ``carry_forward`` expands changes into one row per key
and batch, for every batch that exists (holds at least one input row) from the key's first
change on.

Batches get a dense index first (``batch_index``) so that each change can be spread with
``sequence(first, last)`` -- an exact, join-free expansion -- instead of a range join.  Times of
batches are looked up before that, a block of batches at a time, so that the rows of the result,
which are many times the input, are never shuffled or sorted.  The
index is numbered within each UTC day (a window partitioned by day, at most 28,800 three-second
batches per day) plus the day's offset from a one-row-per-day table, so no step orders all
batches in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import DAY_MS, floor_div
from clicktide.operators.windows import spread_partitions

#: Batches whose times are looked up together.
BLOCK = 512


def batch_index(batches: DataFrame, batch_col: str, index_col: str = "batch_idx") -> DataFrame:
    """Distinct values of ``batch_col`` (epoch ms) with their dense 0-based rank."""
    distinct = batches.select(batch_col).distinct().withColumn(
        "_day", floor_div(F.col(batch_col), DAY_MS))
    per_day = distinct.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    # One row per day: the number of batches in all earlier days.
    offsets = per_day.select(
        "_day",
        F.coalesce(F.sum("_n").over(Window.orderBy("_day").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = distinct.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_day").orderBy(batch_col)) - 1)
    return (within.join(offsets, "_day")
            .select(batch_col, (F.col("_i") + F.col("_offset")).cast("long").alias(index_col)))


def carry_forward(changes: DataFrame, keys: Sequence[str], batch_col: str,
                  index: DataFrame, index_col: str = "batch_idx") -> DataFrame:
    """One row per key and indexed batch from the key's first change on.

    ``changes`` holds ``keys``, ``batch_col`` and value columns; each row is the key's state
    as of that batch.  ``index`` comes from ``batch_index`` and lists every batch to report.
    The expansion per key is bounded by the number of batches.  Rows of one block of batches come
    out together, key by key, so that they also take little room when they are written.
    """
    values = [c for c in changes.columns if c not in set(keys) | {batch_col}]
    total = index.select((F.max(index_col) + F.lit(1)).alias("t")).scalar()
    nxt = F.lead(index_col).over(Window.partitionBy(*keys).orderBy(index_col))
    spans = (changes.join(index, batch_col)
             .select(*keys, *values, F.col(index_col).alias("_from"),
                     (F.coalesce(nxt, total) - F.lit(1)).alias("_to")))
    block = F.floor(F.col(index_col) / BLOCK).alias("_block")
    times = index.groupBy(block).agg(F.sort_array(F.collect_list(batch_col)).alias("_times"))
    parts = spans.select("*", F.explode(F.sequence(
        F.floor(F.col("_from") / BLOCK), F.floor(F.col("_to") / BLOCK))).alias("_block"))
    # The parts are few and their expansion is large: spread them over an explicit number of
    # partitions so the expansion is not left to the few tasks adaptive execution would keep.
    parts = parts.repartition(spread_partitions(parts), "_block")
    first = F.greatest(F.col("_from") - F.col("_block") * BLOCK, F.lit(0))
    last = F.least(F.col("_to") - F.col("_block") * BLOCK, F.lit(BLOCK - 1))
    return parts.join(times, "_block").select(
        F.explode(F.slice("_times", (first + 1).cast("int"), (last - first + 1).cast("int"))).alias(batch_col),
        *keys, *values)
