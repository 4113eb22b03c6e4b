"""Batch click jobs against their reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os
import uuid

import pytest

from clicktide.plans import click_sql as sql
from clicktide.plans import clicks as plans
from tests.conftest import duck_for
from tests.oracle import assert_same

CASES = [
    (plans.click_log_parse, sql.CLICK_LOG_PARSE_SQL),
    (plans.click_log_rejects, sql.CLICK_LOG_REJECTS_SQL),
    (plans.click_log_quality, sql.CLICK_LOG_QUALITY_SQL),
    (plans.kafka_payload_extract, sql.KAFKA_PAYLOAD_EXTRACT_SQL),
    (plans.click_totals, sql.CLICK_TOTALS_SQL),
    (plans.top_ads, sql.TOP_ADS_SQL),
    (plans.top_ads_nested, sql.TOP_ADS_NESTED_SQL),
    (plans.top_ads_printed, sql.TOP_ADS_PRINTED_SQL),
    (plans.top_ads_per_day, sql.TOP_ADS_PER_DAY_SQL),
    (plans.clicks_per_area_day, sql.CLICKS_PER_AREA_DAY_SQL),
    (plans.clicks_per_city_day, sql.CLICKS_PER_CITY_DAY_SQL),
    (plans.distinct_users_per_ad_day, sql.DISTINCT_USERS_PER_AD_DAY_SQL),
    (plans.click_hourly_profile, sql.CLICK_HOURLY_PROFILE_SQL),
    (plans.late_click_report, sql.LATE_CLICK_REPORT_SQL),
    (plans.clicks_per_batch, sql.CLICKS_PER_BATCH_SQL),
    (plans.ad_log_duplicate_report, sql.AD_LOG_DUPLICATE_REPORT_SQL),
    (plans.click_trend_last_hour, sql.CLICK_TREND_LAST_HOUR_SQL),
    (plans.click_trend_as_of, sql.CLICK_TREND_LAST_HOUR_SQL),
    (plans.click_trend_24h, sql.CLICK_TREND_24H_SQL),
    (plans.click_trend_event_clock, sql.CLICK_TREND_EVENT_CLOCK_SQL),
    (plans.click_panes, sql.CLICK_PANES_SQL),
    (plans.top_cities_per_area_day, sql.TOP_CITIES_PER_AREA_DAY_SQL),
    (plans.heavy_users_per_day, sql.HEAVY_USERS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_sf001(spark, sf001, duck_sf001, job, statement):
    assert_same(job(spark, sf001), duck_sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_odd(spark, odd, duck_odd, job, statement):
    assert_same(job(spark, odd), duck_odd, statement)


def _small_ad_log(spark, scratch, seed: int) -> str:
    """Write a small made-up ad_log table: ties, copies, re-sent lines, bad lines, late and
    early clicks around midnight, over a few hours of arrivals."""
    import random
    from clicktide.sources.tables import TOPIC_SCHEMA
    rng = random.Random(seed)
    start = 1709596800000 - 2 * 3_600_000  # two hours before a UTC midnight
    rows = []
    offset = 0
    for i in range(1500):
        arrival = start + rng.randrange(0, 4 * 3_600_000)
        event = arrival - rng.choice([600, 2500, 4900, 86_400_000 + 7, -120_000])
        area = rng.choice(["north", "north_east", "", "east"])
        ad = rng.choice(["1", "1", "1", "2", "3", "012", "12", "4 ", "5"])
        line = f"{event},{area},City,{100 + rng.randrange(6)},{ad}"
        if i % 97 == 0:
            line = rng.choice(["", "x1,a,b,c,d", f"{event},a,b,c", f"{event};a;b;c;d"])
        value = None if i % 211 == 0 else line.encode()
        part = rng.randrange(3)
        offset += 1
        rec = (None, value, "ad_log", part, offset, arrival)
        rows.append(rec)
        if i % 50 == 0:
            rows.append(rec)
        if i % 70 == 0:
            offset += 1
            rows.append((None, value, "ad_log", part, offset, arrival + 40))
    import datetime as dt
    data = [(k, v, t, p, o, dt.datetime.fromtimestamp(a / 1000, dt.timezone.utc), 0)
            for k, v, t, p, o, a in rows]
    folder = os.path.join(scratch, f"small-{uuid.uuid4().hex}")
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(2).write.parquet(
        os.path.join(folder, "ad_log.parquet"))
    return folder


@pytest.mark.parametrize("seed", [1, 2])
def test_top_ads_history_small(spark, scratch, seed):
    folder = _small_ad_log(spark, scratch, seed)
    con = duck_for(folder)
    assert_same(plans.top_ads_history(spark, folder), con, sql.TOP_ADS_HISTORY_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_click_trend_history_small(spark, scratch, seed):
    folder = _small_ad_log(spark, scratch, seed)
    con = duck_for(folder)
    assert_same(plans.click_trend_history(spark, folder), con, sql.CLICK_TREND_HISTORY_SQL)


@pytest.mark.parametrize("hours_back", [0, 5, 30])
def test_panes_sum_to_the_trend_as_of(spark, odd, hours_back):
    from pyspark.sql import functions as F
    records = plans.ad_log(spark, odd)
    as_of = plans.last_refresh_end(records) - hours_back * 3_600_000
    trend = plans.click_trend_as_of(spark, odd, as_of_ms=as_of)
    panes = plans.click_panes(spark, odd).where(
        (F.col("pane_end_ms") > as_of - 3_600_000) & (F.col("pane_end_ms") <= as_of))
    summed = panes.groupBy("ad_id", "minute").agg(F.sum("clicks").cast("long").alias("clicks"))
    assert trend.exceptAll(summed).count() == 0
    assert summed.exceptAll(trend).count() == 0
    assert trend.count() > 0
