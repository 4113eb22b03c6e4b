"""Sliding windows written out in blocks of window ends."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clicktide.operators import windows

PANES = [(6 * i, f"ad{i * j % 7}", 1 + i % 3) for i in range(-15, 60) for j in (1, 2)] + [(30, None, 2)]


@pytest.fixture
def counted(spark, monkeypatch):
    monkeypatch.setattr(windows, "BLOCK", 8)
    monkeypatch.setattr(windows, "SHARES", 2)
    panes = spark.createDataFrame(PANES, "pane_end_ms long, ad_id string, clicks long")
    return windows.windows_from_panes(panes, 120, 6, ["ad_id"])


def test_windows_across_blocks_hold_every_pane_once(counted):
    expected = Counter()
    for end, ad, clicks in PANES:
        for later in range(0, 120, 6):
            expected[end + later, ad] += clicks
    found = [((r.window_end_ms, r.ad_id), r.clicks) for r in counted.collect()]
    assert len(found) == len(expected) and dict(found) == expected


def test_rows_of_a_block_come_out_together(counted):
    rows = counted.select(F.spark_partition_id(), F.floor(F.col("window_end_ms") / 48), "ad_id").collect()
    blocks = [key for key, _ in groupby((task, block) for task, block, _ in rows)]
    assert max(Counter(blocks).values()) <= 2
    assert max(Counter(block for _, block in set(blocks)).values()) <= 2
