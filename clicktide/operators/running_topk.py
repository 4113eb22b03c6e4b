"""The top k of every group as it stood after each batch, for ever-growing counts.

Input: *changes* -- for each (group, item) the running count after every batch in which it
grew.  Because counts never shrink, the top k after a batch can only hold items that were in
the top k before it or that grew in it; every other item is still beaten by at least k items.
That turns the ranking into a fold over a group's changes with a state of k entries.

The fold runs in two levels so that no task holds a whole group's history:

1. per group, over *chunk leaders* (the top k of each time chunk among the items that changed in
   it, with their counts at its end), giving the top k at the start of every chunk.  An item of
   the overall top k leads the chunk in which it grew last, for those before it there stay
   before it;
2. per (group, chunk), over that chunk's changes, starting from the chunk's opening state.

A group's history is split into chunks of ``chunk_ms``; level 1 sees at most k rows per chunk,
level 2 one row per change inside one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.functions.clock import floor_div
from clicktide.operators.ranking import top_k


def _top(state: dict, k: int) -> list[tuple]:
    return sorted(state.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def _sorted_columns(pdf: pd.DataFrame, order_col: str, item_col: str, count_col: str):
    """The order, item and count columns as plain lists, sorted by the order column."""
    ordered = pdf.sort_values(order_col, kind="stable")
    return (ordered[order_col].tolist(), ordered[item_col].tolist(),
            [int(c) for c in ordered[count_col].tolist()])


def _runs(keys: list, items: list, counts: list):
    """Yield (key, {item: count}) for each run of equal consecutive keys."""
    i, n = 0, len(keys)
    while i < n:
        key = keys[i]
        changed = {}
        while i < n and keys[i] == key:
            changed[items[i]] = counts[i]
            i += 1
        yield key, changed


def running_changes(counts: DataFrame, group_cols: Sequence[str], item_col: str,
                    batch_col: str, count_col: str) -> DataFrame:
    """Per-batch increments to running counts: the total of each (group, item) after every
    batch in which it grew.  The window is per (group, item), so its size is bounded by the
    number of batches."""
    w = (Window.partitionBy(*group_cols, item_col).orderBy(batch_col)
         .rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(*group_cols, item_col, batch_col,
                         F.sum(count_col).over(w).cast("long").alias(count_col))


def chunk_leaders(changes: DataFrame, group_cols: Sequence[str], item_col: str,
                  count_col: str, k: int) -> DataFrame:
    """The top ``k`` of each group and ``_chunk`` by the items' counts at the end of the chunk."""
    chunks = [*group_cols, "_chunk"]
    ends = changes.groupBy(*chunks, item_col).agg(F.max(count_col).alias(count_col))
    return top_k(ends, chunks, count_col, item_col, k).select(*chunks, item_col, count_col)


def running_top_k(changes: DataFrame, group_cols: Sequence[str], item_col: str,
                  batch_col: str, count_col: str, k: int,
                  chunk_ms: int = 3_600_000) -> DataFrame:
    """The top k of each group after every batch in which the group changed.

    Returns ``group_cols``, ``batch_col`` and ``items`` / ``counts`` arrays in rank order
    (largest count first, ties by smaller item in binary order).
    """
    group_cols = list(group_cols)
    item_type = changes.schema[item_col].dataType
    group_fields = [changes.schema[c] for c in group_cols]
    chunked = changes.withColumn("_chunk", floor_div(F.col(batch_col), chunk_ms))

    # Level 1: the leaders of every chunk, folded per group.
    leaders = chunk_leaders(chunked, group_cols, item_col, count_col, k)
    opening_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in group_fields]
        + [T.StructField("_chunk", T.LongType()),
           T.StructField("_items", T.ArrayType(item_type)),
           T.StructField("_counts", T.ArrayType(T.LongType()))])

    def openings(pdf: pd.DataFrame) -> pd.DataFrame:
        chunks, items, counts = _sorted_columns(pdf, "_chunk", item_col, count_col)
        out = []
        state: dict = {}
        for chunk, changed in _runs(chunks, items, counts):
            top = _top(state, k)
            out.append((chunk, [t[0] for t in top], [t[1] for t in top]))
            state = dict(top)
            state.update(changed)
        frame = pd.DataFrame(out, columns=["_chunk", "_items", "_counts"])
        for c in group_cols:
            frame[c] = pdf[c].iloc[0]
        return frame[[f.name for f in opening_schema.fields]]

    opening = leaders.groupBy(*group_cols).applyInPandas(openings, opening_schema)

    # Level 2: fold each chunk's changes from its opening state.
    result_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in group_fields]
        + [T.StructField(batch_col, changes.schema[batch_col].dataType),
           T.StructField("items", T.ArrayType(item_type)),
           T.StructField("counts", T.ArrayType(T.LongType()))])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        state = dict(zip(first["_items"], (int(c) for c in first["_counts"])))
        batches, items, counts = _sorted_columns(pdf, batch_col, item_col, count_col)
        out = []
        for batch, changed in _runs(batches, items, counts):
            state.update(changed)
            top = _top(state, k)
            state = dict(top)
            out.append((batch, [t[0] for t in top], [t[1] for t in top]))
        frame = pd.DataFrame(out, columns=[batch_col, "items", "counts"])
        for c in group_cols:
            frame[c] = first[c]
        return frame[[f.name for f in result_schema.fields]]

    with_opening = chunked.join(opening, group_cols + ["_chunk"])
    return with_opening.groupBy(*group_cols, "_chunk").applyInPandas(fold, result_schema)
