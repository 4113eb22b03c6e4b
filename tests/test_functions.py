"""Column-level rules: token splitting, click-line validity, labels, encode/parse round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.functions.clock import day_label, minute_label
from clicktide.functions.text import split_tokens
from clicktide.operators.parse import click_rejects, typed_clicks
from clicktide.sources.tables import TOPIC_SCHEMA

SPACE_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a\tb"]),
    ("a b\r", ["a", "b\r"]),
    ("Ruren, ruren", ["Ruren,", "ruren"]),
    (None, None),
]

TAB_CASES = [
    ("b\ta c\tB\tb", ["b", "a c", "B", "b"]),
    ("\t\t", []),
    ("a\t\t", ["a"]),
    ("\ta", ["", "a"]),
    ("", [""]),
    ("a b", ["a b"]),
]


def _split(spark, cases, sep):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)],
                               "i int, v string")
    rows = df.select("i", split_tokens(F.col("v"), sep).alias("t")).orderBy("i").collect()
    return [r.t for r in rows]


def test_split_on_space(spark):
    assert _split(spark, SPACE_CASES, " ") == [want for _, want in SPACE_CASES]


def test_split_on_tab(spark):
    assert _split(spark, TAB_CASES, "\t") == [want for _, want in TAB_CASES]


def _records(spark, lines):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else (v if isinstance(v, bytes) else v.encode()),
             "ad_log", 0, i, ts, 0) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


LINE_CASES = [
    ("1704110400000,a,b,100", "fields"),
    ("1704110400000,a,b,100,", "fields"),
    ("1704110400000,a,b,100,,,", "fields"),
    ("x,a,b,100,1", "ts"),
    (" 1704110400000,a,b,100,1", "ts"),
    ("1704110400000 ,a,b,100,1", "ts"),
    ("1704110400000\n,a,b,100,1", "ts"),
    ("99999999999999999999,a,b,100,1", "ts"),
    ("253402300800000,a,b,100,1", "ts"),
    ("-62135596800001,a,b,100,1", "ts"),
    ("", "fields"),
    ("1704110400000;a;b;100;1", "fields"),
    (None, "null"),
    (b"1704110400000,a\xff,b,100,1", "encoding"),
    ("1704110400000,a,b,100,1,extra", None),
    ("1704110400000,,b,100,01", None),
    ("1704110400000,north_east,b,100,1", None),
    ("+1704110400000,a,b,100,1", None),
    ("-62135596800000,a,b,100,1", None),
    ("253402300799999,a,b,100,1", None),
    ("1704110400000,a,b,100,,x", None),
]


def test_click_line_rules(spark):
    records = _records(spark, [line for line, _ in LINE_CASES])
    reasons = {r.offset: r.reason for r in click_rejects(records).collect()}
    valid = {r.offset for r in typed_clicks(records).collect()}
    for i, (line, want) in enumerate(LINE_CASES):
        if want is None:
            assert i in valid and i not in reasons, line
        else:
            assert reasons.get(i) == want and i not in valid, (line, reasons.get(i))


def test_valid_fields_taken_as_written(spark):
    records = _records(spark, ["1704110400000,,b,100,01", "1704110400000,north_east,b ,7,4 ,x"])
    rows = sorted(typed_clicks(records).collect(), key=lambda r: r.offset)
    assert [(r.area, r.city, r.user_id, r.ad_id) for r in rows] == [
        ("", "b", "100", "01"), ("north_east", "b ", "7", "4 ")]


@pytest.mark.parametrize("ms,day,minute,minute24", [
    (1704110400000, "2024-01-01", "12:00", "12:00"),
    (1704067200000, "2024-01-01", "12:00", "00:00"),
    (1704114300000, "2024-01-01", "01:05", "13:05"),
    (1704071100000, "2024-01-01", "01:05", "01:05"),
    (1704153599999, "2024-01-01", "11:59", "23:59"),
    (-1, "1969-12-31", "11:59", "23:59"),
    (-62135596800000, "0001-01-01", "12:00", "00:00"),
    (253402300799999, "9999-12-31", "11:59", "23:59"),
])
def test_utc_labels(spark, ms, day, minute, minute24):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(
            day_label(F.lit(ms)).alias("d"), minute_label(F.lit(ms)).alias("m"),
            minute_label(F.lit(ms), hour24=True).alias("m24")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.d, row.m, row.m24) == (day, minute, minute24)


field_text = st.text(alphabet=st.characters(blacklist_characters=",\r\n",
                                            blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(
    st.integers(min_value=-62135596800000, max_value=253402300799999),
    field_text, field_text, field_text, field_text.filter(lambda s: s != "")),
    min_size=1, max_size=20))
def test_encode_then_parse_round_trip(spark, rows):
    from clicktide.plans.feed import encode_clicks
    # Made-up typed clicks for the round trip.
    clicks = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        T.StructType([T.StructField("click_id", T.LongType())] + [
            T.StructField(n, t) for n, t in [("ts_ms", T.LongType()), ("area", T.StringType()),
                                             ("city", T.StringType()),
                                             ("user_id", T.StringType()),
                                             ("ad_id", T.StringType())]]))
    lines = encode_clicks(clicks)
    assert lines.where(~F.col("ok")).count() == 0
    records = lines.select(F.lit(None).cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"),
                           F.lit("ad_log").alias("topic"), F.lit(0).alias("partition"),
                           F.col("click_id").alias("offset"),
                           F.current_timestamp().alias("timestamp"),
                           F.lit(0).alias("timestampType"))
    parsed = {r.offset: (r.ts_ms, r.area, r.city, r.user_id, r.ad_id)
              for r in typed_clicks(records).collect()}
    assert parsed == {i: r for i, r in enumerate(rows)}
