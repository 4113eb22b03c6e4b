"""Typed-click jobs, publishing and the synthetic click generator."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from clicktide.plans import feed
from clicktide.plans import feed_sql as sql
from clicktide.operators.parse import typed_clicks
from clicktide.sources import generate
from clicktide.sources.tables import CITY_SCHEMA, TYPED_CLICK_SCHEMA
from tests.oracle import assert_same

CASES = [
    (feed.click_log_encode, sql.CLICK_LOG_ENCODE_SQL),
    (feed.click_feed_publish, sql.CLICK_FEED_PUBLISH_SQL),
    (feed.click_time_labels, sql.CLICK_TIME_LABELS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_matches_reference_sql_sf001(spark, sf001, duck_sf001, job, statement):
    assert_same(job(spark, sf001), duck_sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_matches_reference_sql_odd(spark, odd, duck_odd, job, statement):
    assert_same(job(spark, odd), duck_odd, statement)


def test_encoded_lines_parse_back(spark, odd):
    """Publishing then parsing gives the original five fields (non-empty ad ids)."""
    clicks = feed.click_feed_publish(spark, odd)
    records = clicks.select(F.col("click_id").cast("int").alias("partition"),
                            F.col("click_id").alias("offset"),
                            F.col("value").cast("binary").alias("value"),
                            F.current_timestamp().alias("timestamp"))
    parsed = typed_clicks(records, ["ts_ms", "area", "city", "user_id", "ad_id"])
    from clicktide.sources.tables import read_table
    src = (read_table(spark, odd, "ad_clicks").distinct()
           .where(F.col("ad_id") != "").withColumnRenamed("click_id", "offset"))
    both = parsed.join(src, "offset")
    mismatched = both.where(
        (parsed.ts_ms != src.ts_ms) | (parsed.area != src.area) | (parsed.city != src.city)
        | (parsed.user_id != src.user_id) | (parsed.ad_id != src.ad_id))
    assert mismatched.count() == 0
    publishable = clicks.join(src.select("offset").withColumnRenamed("offset", "click_id"),
                              "click_id")
    assert both.count() == publishable.count()


def test_publish_quarantines_and_lands(spark, scratch):
    # Made-up typed clicks for the test, including rows that cannot be encoded.
    rows = [(1, 1704110400000, "north", "Valmora", "100", "1"),
            (1, 1704110400000, "north", "Valmora", "100", "1"),
            (2, 1704110401000, "south", "Port, Elan", "101", "2"),
            (3, None, "east", "Lirrow", "102", "3"),
            (4, 1704110402000, "", "Lirrow", "103", "")]
    clicks = spark.createDataFrame(rows, TYPED_CLICK_SCHEMA)
    base = os.path.join(scratch, f"publish-{uuid.uuid4().hex}")
    feed.publish_typed_clicks(clicks, "ad_log", f"{base}/quarantine",
                              landing_path=f"{base}/landing")
    landed = spark.read.parquet(f"{base}/landing")
    values = sorted(r.value.decode() for r in landed.collect())
    assert values == ["1704110400000,north,Valmora,100,1", "1704110402000,,Lirrow,103,"]
    assert landed.where(F.col("key").isNotNull()).count() == 0
    assert landed.select("partition", "offset").distinct().count() == 2
    reasons = {r.click_id: r.reason for r in spark.read.parquet(f"{base}/quarantine").collect()}
    assert reasons == {2: "separator in city", 3: "null ts_ms"}


def _cities(spark):
    # The weighted city list the generator draws from (made up for the test).
    return spark.createDataFrame(
        [(1, "A", "north", 30), (2, "B", "east", 30), (3, "C", "south", 10),
         (4, "D", "south", 20), (4, "E", "central", 10), (5, "F", "west", 0)], CITY_SCHEMA)


def test_generator_shares_and_determinism(spark):
    cities = _cities(spark)
    n = 100_000
    a = generate.generate_clicks(spark, cities, n, 7, 1_000, 10, num_partitions=3)
    b = generate.generate_clicks(spark, cities, n, 7, 1_000, 10, num_partitions=11)
    assert a.count() == n
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    shares = {r.city: r["count"] / n for r in a.groupBy("city").count().collect()}
    want = {"A": 0.3, "B": 0.3, "C": 0.1, "D": 0.2, "E": 0.1}
    assert set(shares) == set(want)
    for city, share in want.items():
        assert abs(shares[city] - share) < 0.01
    users = {r.user_id: r["count"] / n for r in a.groupBy("user_id").count().collect()}
    assert set(users) == {str(u) for u in range(100, 106)}
    assert all(abs(s - 1 / 6) < 0.01 for s in users.values())
    ads = {r.ad_id: r["count"] / n for r in a.groupBy("ad_id").count().collect()}
    assert set(ads) == {str(x) for x in range(1, 6)}
    assert all(abs(s - 0.2) < 0.01 for s in ads.values())
    ts = a.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    assert tuple(ts) == (1_000, 1_000 + (n - 1) * 10)


def test_city_shares_and_failures(spark):
    shares = generate.city_draw_shares(_cities(spark)).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    assert [r.share for r in shares if r.city_name == "F"] == [0.0]
    for bad in ([(1, "A", "n", 0)], [(1, "A", "n", -1), (2, "B", "n", 3)],
                [(1, "A", "n", None)], []):
        with pytest.raises(ValueError):
            generate.city_draw_shares(spark.createDataFrame(bad, CITY_SCHEMA)).collect()


def test_mock_feed_lines(spark, odd):
    lines = feed.mock_click_feed(spark, odd, n=500)
    rows = lines.collect()
    assert len(rows) == 500
    for r in rows[:50]:
        assert r.value == f"{r.ts_ms},{r.area},{r.city},{r.user_id},{r.ad_id}"
