"""Connected components of links between ids, in Spark and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from clicktide.session import scratch_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` as a table written to the shared folder: its lineage ends there, and a lost
    executor costs nothing that is done."""
    spark = frame.sparkSession
    path = scratch_dir(spark, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id that it reaches, for links ``a``, ``b``.

    Nodes that are the smallest of their component have no row.  Every round hangs each node's
    neighbours on the smallest one, first the larger and then the smaller ones, until all
    components are stars; the number of rounds follows the logarithm of their size.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(larger.join(least, "a").where("b > m").select(
            F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))).distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that each of ``n`` nodes reaches by links between ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root
