"""Approximate jobs checked against exact answers computed in DuckDB."""

from __future__ import annotations

import pytest

from clicktide.plans import click_sql, clicks, words
from clicktide.plans import word_sql

DIRS = ["sf001", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", DIRS)
def test_approx_top_ads_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    exact = con.execute("WITH " + click_sql.VALID_CLICKS + """
        SELECT day, ad_id, c, sum(c) OVER (PARTITION BY day) AS n
        FROM (SELECT day, ad_id, count(*) AS c FROM clicks GROUP BY day, ad_id)""").fetchall()
    true = {(d, a): (c, n) for d, a, c, n in exact}
    got = {(r["day"], r["ad_id"]): r["clicks_est"]
           for r in _rows(clicks.approx_top_ads(spark, base))}
    for (day, ad), (c, n) in true.items():
        if c > 0.01 * n:
            assert (day, ad) in got, (day, ad, c, n)
    for key, est in got.items():
        c, n = true[key]
        assert c > 0.009 * n
        assert abs(est - c) <= 0.001 * n


@pytest.mark.parametrize("which", DIRS)
def test_approx_top_words_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    exact = con.execute("SELECT * FROM (" + word_sql.WORD_COUNT_TOTAL_SQL + ")").fetchall()
    true = dict(exact)
    n = sum(true.values())
    got = {r["word"]: r["n_est"] for r in _rows(words.approx_top_words(spark, base))}
    assert {w for w, c in true.items() if c > 0.005 * n} <= set(got)
    for word, est in got.items():
        assert true[word] > 0.004 * n
        assert abs(est - true[word]) <= 0.0005 * n


def _share_within(pairs, tolerance=0.05, share=0.95):
    good = sum(1 for est, exact in pairs if abs(est - exact) <= tolerance * exact)
    return good >= share * len(pairs)


@pytest.mark.parametrize("which", DIRS)
def test_approx_distinct_users(spark, request, which):
    base = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    exact = {(d, a): (c, u) for d, a, c, u in
             con.execute(click_sql.DISTINCT_USERS_PER_AD_DAY_SQL).fetchall()}
    got = _rows(clicks.approx_distinct_users_per_ad_day(spark, base))
    assert {(r["day"], r["ad_id"]) for r in got} == set(exact)
    pairs = []
    for r in got:
        c, u = exact[(r["day"], r["ad_id"])]
        assert r["clicks"] == c
        assert 1 <= r["users_est"] <= c
        pairs.append((r["users_est"], u))
    assert _share_within(pairs)


@pytest.mark.parametrize("which", DIRS)
def test_approx_distinct_words_per_hour(spark, request, which):
    base = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    exact = con.execute("""
        WITH lines AS (
            SELECT (epoch_us(arrival) // 1000 // 3600000) * 3600000 AS h, value,
                   CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(value, ' '), ' ') END AS t
            FROM text_lines WHERE feed = 'socket'
        )
        SELECT h, sum(len(t)) AS tokens, (SELECT count(DISTINCT x) FROM
            (SELECT unnest(flatten(list(t))) AS x)) AS words
        FROM lines GROUP BY h""").fetchall()
    true = {h: (t, w) for h, t, w in exact}
    got = _rows(words.approx_distinct_words_per_hour(spark, base))
    assert {r["hour_start_ms"] for r in got} == set(true)
    pairs = []
    for r in got:
        tokens, distinct = true[r["hour_start_ms"]]
        assert r["tokens"] == tokens
        assert r["words_est"] <= tokens
        pairs.append((r["words_est"], distinct))
    assert _share_within(pairs)


@pytest.mark.parametrize("which", DIRS)
def test_arrival_lag_quantiles(spark, request, which):
    base = request.getfixturevalue(which)
    con = request.getfixturevalue(f"duck_{which}")
    lags = {}
    for day, lag in con.execute("WITH " + click_sql.VALID_CLICKS + """
            SELECT arrival_day, arrival_ms - ts_ms FROM clicks""").fetchall():
        lags.setdefault(day, []).append(lag)
    got = _rows(clicks.arrival_lag_quantiles(spark, base))
    assert {r["day"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["day"]])
        n = len(values)
        assert r["clicks"] == n
        assert r["min_ms"] == values[0] and r["max_ms"] == values[-1]
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            lo = sum(1 for v in values if v < r[col])
            hi = sum(1 for v in values if v <= r[col])
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["day"], col)
