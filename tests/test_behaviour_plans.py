"""Jobs on user behaviour and ranking changes: reference SQL, and plain replays of the clicks."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.operators.parse import typed_clicks
from clicktide.plans import behaviour as plans
from clicktide.plans import behaviour_sql as sql
from clicktide.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (plans.ad_area_share_trend, sql.AD_AREA_SHARE_TREND_SQL),
    (plans.user_click_sessions, sql.USER_CLICK_SESSIONS_SQL),
    (plans.abuse_filtered_clicks, sql.ABUSE_FILTERED_CLICKS_SQL),
    (plans.related_ads, sql.RELATED_ADS_SQL),
]
DAY_MS = 86_400_000


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, odd, duck_odd, job, statement):
    assert_same(job(spark, sf001), duck_sf001, statement)
    assert_same(job(spark, odd), duck_odd, statement)


def _clicks(spark, base):
    clicks = typed_clicks(read_table(spark, base, "ad_log"), keys=["partition", "offset", "timestamp"])
    return clicks.withColumn("day", F.timestamp_millis("ts_ms").cast("date").cast("string")).orderBy(
        "timestamp", "partition", "offset").collect()


def _top(counts):
    return [ad for ad, _ in sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:3]]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_late_clicks_one_by_one(spark, name):
    counts, late = defaultdict(Counter), []
    for c in _clicks(spark, data_dir(name)):
        if c.arrival_ms >= (c.ts_ms // DAY_MS + 1) * DAY_MS:
            late.append(c)
            counts[c.day, c.area] += Counter()
        else:
            counts[c.day, c.area][c.ad_id] += 1
    want = {group: [0, 0] for group in counts}
    for c in late:
        group = c.day, c.area
        before = _top(counts[group])
        counts[group][c.ad_id] += 1
        want[group][0] += 1
        want[group][1] += before != _top(counts[group])
    got = plans.late_click_rank_changes(spark, data_dir(name)).collect()
    assert {(r.day, r.area): [r.late_clicks, r.rank_changes] for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rank_changes_batch_by_batch(spark, name):
    batches = defaultdict(list)
    for c in _clicks(spark, data_dir(name)):
        batches[c.arrival_ms // 3000 * 3000].append(c)
    counts, want = defaultdict(Counter), set()
    for start, clicks in sorted(batches.items()):
        groups = {(c.day, c.area) for c in clicks}
        old = {group: _top(counts[group]) for group in groups}
        for c in clicks:
            counts[c.day, c.area][c.ad_id] += 1
        for group in groups:
            new = _top(counts[group])
            for ad in {*old[group], *new}:
                ranks = [top.index(ad) + 1 if ad in top else None for top in (old[group], new)]
                if ranks[0] != ranks[1]:
                    want.add((start, *group, ad, *ranks, counts[group][ad]))
    got = [tuple(r) for r in plans.top_ads_rank_changes(spark, data_dir(name)).collect()]
    assert set(got) == want
    assert len(got) == len(want)


def test_visits_shuffle_clicks_only_once(spark, sf001, capsys):
    plans.user_click_sessions(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
