"""How many owners any two items share, without writing out the pairs of each owner's items.

An owner of most items would make nearly all pairs of them.  Here items and owners are dealt into
blocks, and a task compares two blocks of items over one block of owners as a product of two
small matrices.  It passes on one count for each pair of items, however many owners share them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_PER_BLOCK = 2_000
OWNERS_PER_BLOCK = 2_000


def shared_owners(owned: DataFrame, item: str, owner: str, items_per_block: int = ITEMS_PER_BLOCK,
                  owners_per_block: int = OWNERS_PER_BLOCK) -> DataFrame:
    """Pairs ``a``, ``b`` of different items and ``shared``, the number of owners that have both.

    ``owned`` is read twice.  Repeated rows and rows with a null count once and never.  Each pair
    comes once, in either order; pairs without a common owner don't come.
    """
    n_items, n_owners = owned.agg(F.approx_count_distinct(item),
                                  F.approx_count_distinct(owner)).first()
    blocks = max(1, math.ceil(n_items / items_per_block))
    parts = max(1, math.ceil(n_owners / owners_per_block))
    rows = owned.where(F.col(item).isNotNull() & F.col(owner).isNotNull()).select(
        F.col(item).cast("string").alias("item"), F.col(owner).alias("owner"),
        F.pmod(F.xxhash64(item), F.lit(blocks)).alias("block"),
        F.pmod(F.xxhash64(owner), F.lit(parts)).alias("part"))
    tiles = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "item", "owner", "block", "part", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))

    def count(tile: pd.DataFrame) -> pd.DataFrame:
        low, high = tile["low"].iloc[0], tile["high"].iloc[0]
        owners, column = np.unique(tile["owner"], return_inverse=True)

        def matrix(block: int) -> tuple[np.ndarray, np.ndarray]:
            inside = (tile["block"] == block).to_numpy()
            items, row = np.unique(tile["item"][inside], return_inverse=True)
            has = np.zeros((len(items), len(owners)), np.float32)
            has[row, column[inside]] = 1
            return items, has

        first, has_first = matrix(low)
        second, has_second = (first, has_first) if low == high else matrix(high)
        shared = has_first @ has_second.T
        a, b = np.nonzero(np.triu(shared, 1) if low == high else shared)
        return pd.DataFrame({"a": first[a], "b": second[b], "shared": shared[a, b].astype(np.int64)})

    return tiles.groupBy("low", "high", "part").applyInPandas(
        count, "a string, b string, shared long").groupBy("a", "b").agg(
        F.sum("shared").alias("shared"))
