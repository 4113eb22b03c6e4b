"""Shared owners against a count of all pairs, over many small blocks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from clicktide.operators.overlap import shared_owners


def test_counts_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    rows = [(f"i{draw.randrange(30)}", draw.randrange(40)) for _ in range(300)]
    rows += [(f"i{item}", 99) for item in range(30)] + rows[:20] + [(None, 1), ("i1", None)]
    items = defaultdict(set)
    for item, owner in rows:
        if item is not None and owner is not None:
            items[owner].add(item)
    want = Counter(pair for held in items.values() for pair in combinations(sorted(held), 2))
    owned = spark.createDataFrame(rows, "item string, owner long")
    for blocks in ((7, 9), (1000, 1000)):
        found = shared_owners(owned, "item", "owner", *blocks).collect()
        assert len(found) == len(want)
        assert {tuple(sorted((r.a, r.b))): r.shared for r in found} == want


def test_no_rows(spark):
    assert shared_owners(spark.createDataFrame([], "item string, owner long"), "item", "owner").count() == 0
