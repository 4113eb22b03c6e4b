"""Heavy hitters in bounded memory: mergeable Misra-Gries summaries.

A summary keeps at most ``k`` (item, count) counters per group.  Pruning a larger set
subtracts its (k+1)-th largest count from every counter and drops the ones that reach zero;
summaries merge by adding counters and pruning again.  After any sequence of merges an item's
estimate lies in ``[true - N/(k+1), true]`` for a group of N items (Agarwal et al., "Mergeable
Summaries", PODS 2012), so every item above ``phi * N`` survives when ``1/(k+1) < phi``.

The Spark plan keeps every step bounded:

1. ``mapInPandas`` builds one summary per input partition, folding Arrow batches into it and
   pruning as it goes -- memory O(k) per group in the task, whatever the partition size;
2. summaries are merged per (group, salt) with ``applyInPandas``: a salt spreads the
   partitions' summaries, so a hot group is merged by many tasks;
3. a last merge per group sees at most ``salts * k`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count, drop non-positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _merge(frames: Sequence[pd.DataFrame], keys: list[str], k: int) -> pd.DataFrame:
    """Merge summaries (keys + item + c) group by group and prune each to k counters."""
    merged = (pd.concat(frames, ignore_index=True)
              .groupby(keys, sort=False, dropna=False)["c"].sum())
    if merged.empty:
        return merged.reset_index()
    group_keys = keys[:-1]
    if not group_keys:
        return _prune(merged, k).reset_index()
    level = group_keys[0] if len(group_keys) == 1 else group_keys
    pruned = [_prune(part, k) for _, part in merged.groupby(level=level, sort=False,
                                                            dropna=False)]
    return pd.concat(pruned).reset_index()


def heavy_hitter_summary(df: DataFrame, group_cols: Sequence[str], item_col: str, k: int,
                         salts: int | None = None) -> DataFrame:
    """Misra-Gries summary per group: (group..., item, c) with at most k rows per group."""
    group_cols = list(group_cols)
    keys = group_cols + [item_col]
    fields = [df.schema[c] for c in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields]
                          + [T.StructField("c", T.LongType()),
                             T.StructField("part", T.IntegerType())])
    fold_every = 2 * k

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        summary = None
        for batch in batches:
            counts = (batch.groupby(keys, sort=False, dropna=False).size()
                      .rename("c").reset_index())
            summary = counts if summary is None else pd.concat([summary, counts])
            if len(summary) > fold_every:
                summary = _merge([summary], keys, k)
        if summary is not None and len(summary):
            summary = _merge([summary], keys, k)
            summary["c"] = summary["c"].astype("int64")
            summary["part"] = part
            yield summary

    partials = df.select(*keys).mapInPandas(per_partition, schema)
    if salts is None:
        # About sqrt(P) salts for P input partitions, from the session's setting: asking the
        # DataFrame for its partition count would execute its shuffles an extra time.
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts = max(1, math.isqrt(max(partitions, 1)))
    out_schema = T.StructType(list(schema.fields[:-1]))

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = _merge([pdf[keys + ["c"]]], keys, k)
        merged["c"] = merged["c"].astype("int64")
        return merged[keys + ["c"]]

    salted = (partials.withColumn("salt", F.pmod(F.col("part"), F.lit(salts)))
              .groupBy(*group_cols, "salt").applyInPandas(merge_group, out_schema))
    if group_cols:
        return salted.groupBy(*group_cols).applyInPandas(merge_group, out_schema)
    return (salted.withColumn("_all", F.lit(0)).groupBy("_all")
            .applyInPandas(lambda pdf: merge_group(pdf.drop(columns=["_all"])), out_schema))


def heavy_hitters(df: DataFrame, group_cols: Sequence[str], item_col: str, phi: float,
                  k: int, count_col: str = "n_est") -> DataFrame:
    """Items above ``phi`` of their group's rows, with an estimated count.

    Every item with more than ``phi * N`` rows is reported; a reported item has more than
    ``(phi - 1/(k+1)) * N`` rows; estimates are at most ``N/(k+1)`` below the true count.
    N per group is counted exactly with an ordinary (map-side combined) aggregate.
    """
    if not 1.0 / (k + 1) < phi:
        raise ValueError("k is too small for phi: need 1/(k+1) < phi")
    group_cols = list(group_cols)
    summary = heavy_hitter_summary(df, group_cols, item_col, k)
    if group_cols:
        totals = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        joined = summary.join(totals, group_cols)
    else:
        total = df.select(F.count(F.lit(1)).alias("_n")).scalar()
        joined = summary.withColumn("_n", total)
    slack = 1.0 / (k + 1)
    kept = joined.where(F.col("c") > F.col("_n") * F.lit(phi - slack))
    return kept.select(*group_cols, item_col, F.col("c").cast("long").alias(count_col))
