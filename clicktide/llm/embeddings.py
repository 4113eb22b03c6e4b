"""Near-duplicate vectors within each label, by exact cosine.

Every pair of tiles is compared in the order of the principal components.  After the leading
ones, the rest of a product is at most the product of both remainders' norms; vectors that can
no longer reach the threshold with any other are left out of the next components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktide.llm.components import connected_components, local_components, stored
from clicktide.sources.tables import read_table

THRESHOLD = 0.93
#: Vectors in a tile, about; a task holds two tiles and their products.
TILE = 1500
#: Components after which vectors are left out.
STEPS = (8, 16, 32)


def comparable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be like others: labelled, finite and not zero."""
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("label").isNotNull() & sound
                         & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes along which unit vectors spread most, as columns.

    Every task sums its own products; only these matrices, one for each length, reach the
    Spark driver.
    """
    def products(frames):
        for frame in frames:
            for size, group in frame.groupby(frame["embedding"].map(len)):
                units = unit(np.stack(group["embedding"]))
                yield pd.DataFrame({"size": size, "place": np.arange(size * size),
                                    "value": (units.T @ units).ravel()})

    sums = vectors.select("embedding").mapInPandas(
        products, "size int, place int, value double").groupBy("size", "place").agg(
        F.sum("value").alias("value")).toPandas().sort_values(["size", "place"])
    return {int(size): np.linalg.eigh(group["value"].to_numpy().reshape(size, size))[1][:, ::-1]
            for size, group in sums.groupby("size")}


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors) with a cosine of ``threshold`` or more."""
    a, b = left @ axes, right @ axes
    rows, columns = np.arange(len(a)), np.arange(len(b))
    for step in STEPS:
        if step >= a.shape[1] or not len(rows) or not len(columns):
            break
        reach = a[rows, :step] @ b[columns, :step].T
        reach += np.outer(np.linalg.norm(a[rows, step:], axis=1),
                          np.linalg.norm(b[columns, step:], axis=1))
        able = reach >= threshold - 1e-9
        rows, columns = rows[able.any(axis=1)], columns[able.any(axis=0)]
    i, j = np.nonzero(left[rows] @ right[columns].T >= threshold)
    return rows[i], columns[j]


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Links and components of vectors ``vec_id``, ``embedding``, ``label``.

    Vectors of one label and length are linked when their cosine, in double precision, is at
    least ``threshold``.  Null, zero or non-finite vectors and those without a label are linked
    with nothing.  Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reached)
    and ``kept`` (whether that is the vector itself); an id that comes twice has one row.
    """
    sound = comparable(vectors)
    axes = principal_axes(sound)
    sizes = sound.groupBy("label").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    placed = sound.join(sizes, "label").withColumn(
        "own", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    dealt = placed.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).select(
        "vec_id", "label", "embedding", "own", F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, group in frame.groupby(frame["embedding"].map(len)):
            group = group.sort_values("vec_id")
            ids, units = group["vec_id"].to_numpy(), unit(np.stack(group["embedding"]))
            first = np.flatnonzero(group["own"] == group["low"].iloc[0])
            second = np.flatnonzero(group["own"] == group["high"].iloc[0])
            i, j = close_pairs(units[first], units[second], axes[size], threshold)
            i, j = first[i], second[j]
            i, j = i[ids[i] != ids[j]], j[ids[i] != ids[j]]
            links = np.bincount(i, minlength=len(ids))
            if group["low"].iloc[0] != group["high"].iloc[0]:
                links += np.bincount(j, minlength=len(ids))
            root = local_components(i, j, len(ids))
            out.append(pd.DataFrame({"vec_id": ids, "n_links": links, "root": ids[root]})[links > 0])
        return pd.concat(out)

    found = stored(dealt.groupBy("label", "low", "high").applyInPandas(
        compare, "vec_id long, n_links long, root long"), "vector-links")
    classes = connected_components(found.select(F.col("vec_id").alias("a"),
                                                F.col("root").alias("b")))
    counts = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links")).unionByName(
        found.select("vec_id", "n_links")).groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(classes, counts.vec_id == classes.node, "left").select(
        "vec_id", "n_links", F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col("vec_id"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates among all stored embeddings."""
    return link_vectors(read_table(spark, base, "embeddings"))
