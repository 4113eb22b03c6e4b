"""The running top k against a plain replay of made-up changes."""

import random

from clicktide.operators.running_topk import chunk_leaders, running_changes, running_top_k


def test_top_k_after_every_batch(spark):
    draw = random.Random(6)
    rows = [(draw.choice("xy"), f"i{min(int(draw.expovariate(0.2)), 30)}", draw.randrange(400),
             draw.choice([1, 1, 1, 5])) for _ in range(1500)]
    counts = spark.createDataFrame(rows, "g string, item string, batch long, n long").groupBy(
        "g", "item", "batch").sum("n").withColumnRenamed("sum(n)", "n")
    changes = running_changes(counts, ["g"], "item", "batch", "n")
    found = {(r.g, r.batch): list(zip(r["items"], r["counts"])) for r in running_top_k(
        changes, ["g"], "item", "batch", "n", 3, chunk_ms=25).collect()}
    expected, totals = {}, {"x": {}, "y": {}}
    for batch in range(400):
        for group in "xy":
            now = [r for r in rows if r[0] == group and r[2] == batch]
            for _, item, _, n in now:
                totals[group][item] = totals[group].get(item, 0) + n
            if now:
                expected[group, batch] = sorted(totals[group].items(), key=lambda e: (-e[1], e[0]))[:3]
    assert found == expected


def test_a_chunk_passes_on_its_leaders_only(spark):
    rows = [("x", c, f"i{i:02}", i // 2) for c in (1, 2) for i in range(40)]
    changes = spark.createDataFrame(rows, "g string, _chunk long, item string, n long")
    found = chunk_leaders(changes, ["g"], "item", "n", 3).collect()
    assert sorted((r._chunk, r.item) for r in found) == [
        (c, i) for c in (1, 2) for i in ("i36", "i38", "i39")]
