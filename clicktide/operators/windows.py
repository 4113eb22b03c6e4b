"""Batches, panes and sliding windows over a millisecond clock column.

Windows are half-open ``[end - length, end)`` and epoch-aligned: every window end is a
multiple of the slide.  A *pane* is a tumbling bucket one slide long; a window is the union of
``length / slide`` consecutive panes.

Three ways to answer a windowed count, by cost:

* one window (a snapshot): filter ``end - length <= t < end`` and group -- nothing is copied;
* low overlap (e.g. 6 s windows every 3 s): give every row the few window ends it belongs to
  and group once; the copies are made map-side, before the partial aggregate, so the shuffle
  carries one row per (window, key) per task;
* high overlap (e.g. 60 min every 6 s, 600 windows per row): count per pane first, then turn
  pane counts into window counts with a running sum per key (see ``windows_from_panes``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import floor_div, floor_to

#: Windows whose rows are written together, and tasks that may share the keys of such a block.
BLOCK, SHARES = 200, 4


def _check(length_ms: int, slide_ms: int) -> None:
    if slide_ms <= 0 or length_ms <= 0:
        raise ValueError("window length and slide must be positive")
    if length_ms % slide_ms:
        raise ValueError("the window length must be a multiple of the slide")


def bucket_start(clock_ms: Column, step_ms: int) -> Column:
    """Start of the tumbling bucket of ``step_ms`` holding the clock value."""
    return floor_to(clock_ms, step_ms)


def bucket_end(clock_ms: Column, step_ms: int) -> Column:
    """End (exclusive) of the tumbling bucket of ``step_ms`` holding the clock value."""
    return floor_to(clock_ms, step_ms) + F.lit(step_ms)


def window_ends(clock_ms: Column, length_ms: int, slide_ms: int) -> Column:
    """Array of the ends of every window ``[end - length, end)`` holding the clock value."""
    _check(length_ms, slide_ms)
    first = bucket_end(clock_ms, slide_ms)
    return F.sequence(first, first + F.lit(length_ms - slide_ms), F.lit(slide_ms))


def in_trailing_window(clock_ms: Column, as_of_ms, length_ms: int) -> Column:
    """True when ``as_of - length <= clock < as_of``."""
    as_of = as_of_ms if isinstance(as_of_ms, Column) else F.lit(int(as_of_ms))
    return (clock_ms >= as_of - F.lit(length_ms)) & (clock_ms < as_of)


def sliding_counts(df: DataFrame, clock_ms: Column, length_ms: int, slide_ms: int,
                   keys: Sequence[str], count_col: str = "n",
                   end_col: str = "window_end_ms") -> DataFrame:
    """Rows per (window end, keys) for low-overlap sliding windows; one shuffle."""
    spread = df.select(F.explode(window_ends(clock_ms, length_ms, slide_ms)).alias(end_col),
                       *keys)
    return spread.groupBy(end_col, *keys).agg(F.count(F.lit(1)).alias(count_col))


def pane_counts(df: DataFrame, clock_ms: Column, pane_ms: int, keys: Sequence[str],
                count_col: str = "clicks", end_col: str = "pane_end_ms") -> DataFrame:
    """Rows per (pane end, keys): the reusable building block of the sliding windows."""
    return (df.select(bucket_end(clock_ms, pane_ms).alias(end_col), *keys)
            .groupBy(end_col, *keys).agg(F.count(F.lit(1)).alias(count_col)))


def spread_partitions(df: DataFrame) -> int:
    """Partition count for data about to be expanded many-fold (e.g. panes into windows).

    The input of such a step is small, so adaptive execution would coalesce it into a few
    partitions and leave the large output to a few tasks; a repartition with an explicit
    count (the session's shuffle partitions) is kept as is.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_ranges(ranges: DataFrame, slide_ms: int, keys: Sequence[str],
               count_col: str = "clicks") -> DataFrame:
    """Ranges of windows in which a key has one and the same count, from any that may overlap.

    A range is a row with ``first_end_ms``, ``last_end_ms``, the keys and a count, and stands for
    that count in every window that ends within it.  Each adds its count at its first end and
    takes it off after its last; a running sum per key over these points gives the totals.  When
    ``ranges`` is hash-partitioned on ``keys`` (or a subset) nothing is shuffled.
    """
    c = F.col(count_col).cast("long")
    points = ranges.select(*keys, F.explode(F.array(
        F.struct(F.col("first_end_ms").alias("at"), c.alias("delta")),
        F.struct((F.col("last_end_ms") + slide_ms).alias("at"), (-c).alias("delta")))).alias("pt"))
    merged = (points.select(*keys, "pt.at", "pt.delta")
              .groupBy(*keys, "at").agg(F.sum("delta").alias("delta"))).where("delta <> 0")
    w = Window.partitionBy(*keys).orderBy("at")
    return merged.select(
        *keys, F.col("at").alias("first_end_ms"),
        (F.lead("at").over(w) - slide_ms).alias("last_end_ms"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(count_col)).where(
        F.col(count_col) > 0)


def clip_ranges(ranges: DataFrame, slide_ms: int, after: int | None = None,
                until: int | None = None) -> DataFrame:
    """``ranges`` with only those window ends that lie in ``(after, until]``."""
    if after is not None:
        ranges = ranges.withColumn("first_end_ms", F.greatest("first_end_ms", F.lit(after + slide_ms)))
    if until is not None:
        ranges = ranges.withColumn("last_end_ms", F.least("last_end_ms", F.lit(until)))
    return ranges.where("first_end_ms <= last_end_ms")


def pane_ranges(panes: DataFrame, length_ms: int, slide_ms: int,
                pane_end_col: str = "pane_end_ms") -> DataFrame:
    """``panes`` as ranges: one that ends at P counts in the windows that end at P, P + slide, ...,
    P + length - slide."""
    _check(length_ms, slide_ms)
    return panes.withColumnRenamed(pane_end_col, "first_end_ms").withColumn(
        "last_end_ms", F.col("first_end_ms") + (length_ms - slide_ms))


def windows_from_ranges(ranges: DataFrame, slide_ms: int, keys: Sequence[str],
                        count_col: str = "clicks", end_col: str = "window_end_ms") -> DataFrame:
    """One row for each window and key, with the sum of all ranges that hold it; the work is
    proportional to this output.

    Ranges are cut into blocks of windows, and each task takes whole blocks, one after another.  So
    a file repeats the same few window ends for every key, and the output, which may be hundreds
    of times the input, takes little room when it is written.  Only ranges are shuffled.
    """
    length = BLOCK * slide_ms
    first, last = (floor_div(F.col(c), length) for c in ("first_end_ms", "last_end_ms"))
    cut = ranges.withColumn("_block", F.explode(F.sequence(first, last))).withColumns({
        "first_end_ms": F.greatest("first_end_ms", F.col("_block") * length),
        "last_end_ms": F.least("last_end_ms", (F.col("_block") + 1) * length - slide_ms),
        "_share": F.pmod(F.xxhash64(*keys), F.lit(SHARES))})
    cut = cut.repartition(spread_partitions(cut), "_block", "_share")
    return add_ranges(cut, slide_ms, ["_block", "_share", *keys], count_col).select(
        F.explode(F.sequence("first_end_ms", "last_end_ms", F.lit(slide_ms))).alias(end_col),
        *keys, count_col)


def windows_from_panes(panes: DataFrame, length_ms: int, slide_ms: int, keys: Sequence[str],
                       count_col: str = "clicks") -> DataFrame:
    """Sum pane counts into every window ``[end - length, end)`` that holds at least one."""
    return windows_from_ranges(pane_ranges(panes, length_ms, slide_ms), slide_ms, keys, count_col)
