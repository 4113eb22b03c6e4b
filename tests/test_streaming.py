"""Streaming jobs on small feeds built by the tests, one file per micro-batch.

Each test writes its feed files into a fresh folder under the session's checkpoint folder,
runs the job with an availableNow trigger, and for restart checks stops and resumes from the
same checkpoint before the next file arrives.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clicktide.operators.parse import compare_rejects
from clicktide.session import scratch_dir
from clicktide.sources.tables import  TOPIC_SCHEMA
from clicktide.streaming import common
from clicktide.streaming.common import drain, read_batches

DRAIN = {"availableNow": True}
T0 = dt.datetime(2024, 1, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


# Made-up click lines for the tests: a duplicate line, a tie at the cut, out-of-order event
# times and a click just after midnight.
BATCH0 = ["1704110400000,north,Valmora,100,1", "1704110400000,north,Valmora,100,1",
          "1704110401000,north,Valmora,101,2", "1704110402000,north,Valmora,102,3",
          "1704110403000,north,Valmora,103,4", "1704110404000,south,Oskarvik,104,5"]
BATCH1 = ["1704153600000,north,Valmora,100,2", "1704110405000,north,Valmora,101,4",
          "1704153599999,north,Valmora,102,4", "1704110406000,south,Port Elan,105,5",
          "not a click"]


def _records(lines, first_offset, seconds):
    return [(None, line.encode(), "ad_log", 0, first_offset + i, _at(seconds), 0)
            for i, line in enumerate(lines)]


def test_line_files_with_per_batch_transform(spark):
    from clicktide.sources.lines import read_line_files
    from clicktide.streaming.common import start_per_batch
    from clicktide.plans.words import per_batch_counts
    from clicktide.operators.tokens import explode_tokens
    root = scratch_dir(spark, "test-line-files")
    landing = f"{root}/in"
    # Made-up text lines for the test.
    spark.createDataFrame([("a b a",), ("",), ("  ",)], "value string").coalesce(1) \
        .write.text(landing)
    lines = read_line_files(spark, landing)
    tokens = explode_tokens(lines.select(F.unix_millis("arrival").alias("arrival_ms"), "value"),
                            "value", " ", "token")
    drain(start_per_batch(tokens, per_batch_counts, f"{root}/out", f"{root}/cp",
                          trigger=DRAIN))
    got = sorted((r.word, r.n) for r in read_batches(spark, f"{root}/out").collect())
    assert got == [("", 1), ("a", 2), ("b", 1)]


def test_command_line_refuses_unknown_jobs_and_missing_input():
    from clicktide.streaming.__main__ import parse_args
    for argv in (["no-such-job", "--landing", "x"], ["word-count", "--servers", "x"]):
        with pytest.raises(SystemExit):
            parse_args([*argv, "--checkpoint", "cp", "--output", "out"])


def test_quarantine_against_reject_list(spark):
    records = spark.createDataFrame(_records(["no click", "x,a,b,1,2", BATCH0[0]], 0, 1),
                                    TOPIC_SCHEMA)
    # The made-up quarantine holds one record twice, lacks the other, and has a valid one.
    arrival = int(_at(1).timestamp() * 1000)
    quarantine = spark.createDataFrame(
        [(0, 0, arrival, "fields"), (0, 0, arrival, "fields"), (0, 2, arrival, "ts")],
        "partition int, offset long, arrival_ms long, reason string")
    got = compare_rejects(quarantine, records).orderBy("reason").collect()
    assert [tuple(r) for r in got] == [("2024-01-02", "fields", 1, 1, 0),
                                       ("2024-01-02", "ts", 1, 1, 2)]


def test_change_log_merges_into_a_base(spark, monkeypatch):
    monkeypatch.setattr(common, "BASE_EVERY", 2)
    path = scratch_dir(spark, "test-changes")
    log = common.ChangeLog(spark, path, ["k"], "n", F.sum)
    assert log.read() is None
    for batch in [0, 1, 2, 3, 3, 4]:
        log.write(spark.createDataFrame([("a", 1), (str(batch), 10)], "k string, n long"), batch)
        known = {r.k: r.n for r in common.ChangeLog(spark, path, ["k"], "n", F.sum).read().collect()}
        assert known == {"a": batch + 1} | {str(b): 10 for b in range(batch + 1)}
    kept = {r.batch_id for r in read_batches(spark, f"{path}/changes").collect()}
    assert kept == {2, 3, 4}


STREAMS = {"top-ads": "ad_log", "click-trend": "ad_log", "tail": "ad_log", "word-count": "lines",
           "record-word-count": "ad_log", "receiver-word-count": "feed",
           "sorted-word-count": "lines", "running-word-count": "lines",
           "sliding-word-count": "lines", "queue-count": "queue"}
