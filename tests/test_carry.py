"""State after every batch, carried forward over several blocks of batches."""

import pytest

from clicktide.operators import carry

CHANGES = [("a", 0, 1), ("a", 9_000, 2), ("a", 60_000, 3), ("b", 54_000, 1), (None, 21_000, 5)]
BATCHES = [3_000 * i for i in range(21) if i % 5 != 4]


@pytest.fixture
def carried(spark, monkeypatch):
    monkeypatch.setattr(carry, "BLOCK", 4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    changes = spark.createDataFrame(CHANGES, "word string, batch long, n long")
    index = carry.batch_index(spark.createDataFrame([(b,) for b in BATCHES * 2], "batch long"), "batch")
    yield carry.carry_forward(changes, ["word"], "batch", index)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_every_later_batch_repeats_the_latest_value(carried):
    expected = []
    for batch in BATCHES:
        latest = {word: n for word, at, n in CHANGES if at <= batch}
        expected += [(batch, word, n) for word, n in latest.items()]
    assert sorted(map(tuple, carried.collect()), key=str) == sorted(expected, key=str)


def test_expanded_rows_are_not_shuffled(carried):
    plan = carried._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
