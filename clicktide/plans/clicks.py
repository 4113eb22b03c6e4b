"""Batch click jobs over the stored ``ad_log`` topic table.

Every job counts *valid clicks* with *record identity*: one row per distinct (partition,
offset) whose payload is a valid click line (``clicktide.operators.parse.typed_clicks``).  The
same line sent again under another offset is a new click; a re-read copy is not.

Plan shape shared by the counting jobs: scan (value plus the record keys) -> validity filter
and field extraction in one codegen stage -> record-identity shuffle (a hash ``distinct`` over
the keys and only the fields the job keeps, with a map-side partial step) -> partial/final
hash aggregate on the report keys.  Days travel through shuffles as DATE and are
rendered as text only at the end.  Hot keys (ad '1' holds ~10% of clicks) are absorbed by the
map-side partial aggregates: each task sends one row per key.

Each public job has two layers: a function over DataFrames (``*_of``) that does the work, and
a function of ``(spark, base_dir)`` that reads the stored tables and calls it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import (HOUR_MS, epoch_ms, floor_to, hour_of_day,
                                       minute_label, unix_day)
from clicktide.operators.parse import (click_rejects, parsed_click_table, record_outcomes,
                                       typed_clicks)
from clicktide.operators.ranking import nest_ranked, render_top_line, top_k
from clicktide.operators.carry import batch_index, carry_forward
from clicktide.operators.running_topk import running_changes, running_top_k
from clicktide.operators.sketches import heavy_hitters
from clicktide.operators.windows import (bucket_end, bucket_start, in_trailing_window,
                                         windows_from_panes)
from clicktide.sources.tables import read_table

BATCH_MS = 3_000
REFRESH_MS = 6_000
TREND_LENGTH_MS = 3_600_000


def ad_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_log")


def _day(ms_col: str) -> F.Column:
    return F.date_from_unix_date(unix_day(F.col(ms_col)))


def _label(day_col: str) -> F.Column:
    return F.col(day_col).cast("string").alias(day_col)


# --------------------------------------------------------------------------------------
# Parsing and quarantine
# --------------------------------------------------------------------------------------

def click_log_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed, time-labelled clicks: one row per distinct valid record."""
    return parsed_click_table(ad_log(spark, base))


def click_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records that are not valid click lines, with the reason, for quarantine."""
    return click_rejects(ad_log(spark, base))


def click_log_quality_of(records: DataFrame) -> DataFrame:
    outcomes = record_outcomes(records)
    return (outcomes
            .groupBy(floor_to(F.col("arrival_ms"), HOUR_MS).alias("hour_start_ms"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def click_log_quality(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of valid and rejected records by reason, to watch the feed's health."""
    return click_log_quality_of(ad_log(spark, base))


def kafka_payload_extract(spark: SparkSession, base: str) -> DataFrame:
    """The payload of every record as UTF-8 text; key and metadata dropped, copies kept."""
    return ad_log(spark, base).select(F.col("value").cast("string").alias("value"))


# --------------------------------------------------------------------------------------
# Totals and rankings
# --------------------------------------------------------------------------------------

def click_totals_of(records: DataFrame) -> DataFrame:
    """Clicks per (day DATE, area, ad_id): the full state behind the top-ads ranking."""
    clicks = typed_clicks(records, ["ts_ms", "area", "ad_id"]).select(
        _day("ts_ms").alias("day"), "area", "ad_id")
    return clicks.groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def click_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total clicks per day, area and ad over the whole log."""
    totals = click_totals_of(ad_log(spark, base))
    return totals.select(_label("day"), "area", "ad_id", "clicks")


def top_ads_of(records: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` ads per (day, area); ties go to the smaller ad_id (binary order)."""
    ranked = top_k(click_totals_of(records), ["day", "area"], "clicks", "ad_id", k)
    return ranked.select(_label("day"), "area", F.col("rnk").cast("int").alias("rnk"),
                         "ad_id", "clicks")


def top_ads(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top three ads per day and area over the whole click log."""
    return top_ads_of(ad_log(spark, base), k)


def top_ads_nested_of(records: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_ads_of(records, k)
    return nest_ranked(ranked, ["day", "area"], ["ad_id", "clicks"])


def top_ads_nested(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top ads per day and area gathered into one ordered list per group."""
    return top_ads_nested_of(ad_log(spark, base), k)


def top_ads_printed(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top ads rendered as '(day_area,List((ad,n),...))' lines, keyed by day and area."""
    nested = top_ads_nested_of(ad_log(spark, base), k)
    return nested.select("day", "area", render_top_line("day", "area", "ads").alias("line"))


def top_ads_per_day_of(records: DataFrame, k: int = 10) -> DataFrame:
    clicks = typed_clicks(records, ["ts_ms", "ad_id"]).select(_day("ts_ms").alias("day"), "ad_id")
    per_ad = clicks.groupBy("day", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    # Day totals as a one-row-per-day aggregate joined back, rather than a window over all of
    # a day's ads: the ranking then keeps only k rows per day and task before its shuffle.
    day_totals = per_ad.groupBy("day").agg(F.sum("clicks").alias("day_clicks"))
    ranked = top_k(per_ad, ["day"], "clicks", "ad_id", k).join(day_totals, "day")
    return ranked.select(_label("day"), F.col("rnk").cast("int").alias("rnk"), "ad_id",
                         "clicks", (F.col("clicks") / F.col("day_clicks")).alias("share"))


def top_ads_per_day(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked ads of each day across all areas, with their share of the day."""
    return top_ads_per_day_of(ad_log(spark, base), k)


def top_ads_history_of(records: DataFrame, k: int = 3) -> DataFrame:
    """The running top ``k`` per (day, area) after every three-second arrival batch.

    Plan: per-batch counts -> running totals per (day, area, ad) -> a top-k fold per group
    over the totals that changed (``running_top_k``) -> each group's ranking carried forward
    to every later batch that holds any record (``carry_forward``).  The output has one row
    per batch, group seen so far and rank, so it grows with batches x groups.
    """
    clicks = typed_clicks(records, ["arrival_ms", "ts_ms", "area", "ad_id"]).select(
        bucket_start(F.col("arrival_ms"), BATCH_MS).alias("batch_start_ms"),
        _day("ts_ms").alias("day"), "area", "ad_id")
    counts = clicks.groupBy("batch_start_ms", "day", "area", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    changes = running_changes(counts, ["day", "area"], "ad_id", "batch_start_ms", "clicks")
    tops = running_top_k(changes, ["day", "area"], "ad_id", "batch_start_ms", "clicks", k)
    batches = records.select(
        bucket_start(epoch_ms(F.col("timestamp")), BATCH_MS).alias("batch_start_ms"))
    carried = carry_forward(tops, ["day", "area"], "batch_start_ms",
                            batch_index(batches, "batch_start_ms"))
    ranked = carried.select("batch_start_ms", "day", "area",
                            F.posexplode(F.arrays_zip("items", "counts")).alias("pos", "e"))
    return ranked.select("batch_start_ms", _label("day"), "area",
                         (F.col("pos") + 1).cast("int").alias("rnk"),
                         F.col("e.items").alias("ad_id"), F.col("e.counts").alias("clicks"))


def top_ads_history(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The running top three ads per day and area as it stood after each arrival batch."""
    return top_ads_history_of(ad_log(spark, base), k)


def top_cities_per_area_day(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` cities with the most clicks per day and area; ties by smaller city name."""
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "area", "city"]).select(
        _day("ts_ms").alias("day"), "area", "city")
    per_city = clicks.groupBy("day", "area", "city").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_k(per_city, ["day", "area"], "clicks", "city", k)
    return ranked.select(_label("day"), "area", F.col("rnk").cast("int").alias("rnk"), "city",
                         "clicks")


def heavy_users_per_day(spark: SparkSession, base: str, phi: float = 0.005) -> DataFrame:
    """Users whose clicks exceed ``phi`` of the day's clicks: likely bots or test accounts
    that skew per-ad counts.  Exact counts; day totals are a one-row-per-day aggregate."""
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "user_id"]).select(
        _day("ts_ms").alias("day"), "user_id")
    per_user = clicks.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("clicks"))
    totals = per_user.groupBy("day").agg(F.sum("clicks").alias("day_clicks"))
    heavy = per_user.join(totals, "day").where(
        F.col("clicks") > F.col("day_clicks") * F.lit(phi))
    return heavy.select(_label("day"), "user_id", "clicks",
                        (F.col("clicks") / F.col("day_clicks")).alias("share"))


# --------------------------------------------------------------------------------------
# Breakdowns
# --------------------------------------------------------------------------------------

def clicks_per_area_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks per area and the number of distinct ads clicked there.

    Two-level aggregate (per ad, then per area) instead of a distinct count: the first level
    is the same state as ``click_totals`` and both levels combine map-side.
    """
    totals = click_totals_of(ad_log(spark, base))
    per_area = totals.groupBy("day", "area").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.count(F.lit(1)).alias("ads"))
    return per_area.select(_label("day"), "area", "clicks", "ads")


def clicks_per_city_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks per area and city with the city's share of its area's clicks."""
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "area", "city"]).select(
        _day("ts_ms").alias("day"), "area", "city")
    per_city = clicks.groupBy("day", "area", "city").agg(F.count(F.lit(1)).alias("clicks"))
    area_total = F.sum("clicks").over(Window.partitionBy("day", "area"))
    return per_city.select(_label("day"), "area", "city", "clicks",
                           (F.col("clicks") / area_total).alias("share"))


def distinct_users_per_ad_day(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per (day, ad): clicks per (day, ad, user), then per (day, ad).

    The first level spreads a hot ad over its users, so no single reducer sees all of its
    clicks.
    """
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "ad_id", "user_id"]).select(
        _day("ts_ms").alias("day"), "ad_id", "user_id")
    per_user = clicks.groupBy("day", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    per_ad = per_user.groupBy("day", "ad_id").agg(
        F.sum("c").cast("long").alias("clicks"), F.count(F.lit(1)).alias("users"))
    return per_ad.select(_label("day"), "ad_id", "clicks", "users")


def approx_distinct_users_per_ad_day(spark: SparkSession, base: str,
                                     lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per (day, ad) with a mergeable HLL sketch per group.

    ``lg_config_k = 12`` gives about 1.6% relative standard error; small groups are counted
    exactly by the sketch's list mode.  Memory per group is bounded by the sketch size.
    """
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "ad_id", "user_id"]).select(
        _day("ts_ms").alias("day"), "ad_id", "user_id")
    per_ad = clicks.groupBy("day", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.hll_sketch_estimate(F.hll_sketch_agg(
            F.concat(F.lit("="), "user_id"), lg_config_k)).alias("est"))
    users = F.least(F.greatest(F.col("est"), F.lit(1)), F.col("clicks")).cast("long")
    return per_ad.select(_label("day"), "ad_id", "clicks", users.alias("users_est"))


def approx_top_ads(spark: SparkSession, base: str, phi: float = 0.01,
                   counters: int = 2000) -> DataFrame:
    """Heavy-hitter ads per day: every ad above ``phi`` of the day's clicks, in bounded memory.

    With 2,000 counters per day an estimate is at most 1/2001 of the day's clicks below the
    true count, and only ads above (phi - 1/2001) of the day can be reported.
    """
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "ad_id"]).select(
        _day("ts_ms").alias("day"), "ad_id")
    hitters = heavy_hitters(clicks, ["day"], "ad_id", phi, counters, "clicks_est")
    return hitters.select(_label("day"), "ad_id", "clicks_est")


def click_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per area and UTC hour of day over all days, and how many days contributed."""
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "area"]).select(
        "area", hour_of_day(F.col("ts_ms")).alias("hour"), unix_day(F.col("ts_ms")).alias("d"))
    per_day = clicks.groupBy("area", "hour", "d").agg(F.count(F.lit(1)).alias("c"))
    return per_day.groupBy("area", "hour").agg(
        F.sum("c").cast("long").alias("clicks"), F.count(F.lit(1)).alias("days"))


def arrival_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median and tail delay between event time and arrival per arrival day.

    ``percentile_approx`` keeps a bounded summary per day; its rank error is at most
    1 / ``accuracy`` of the day's clicks.
    """
    clicks = typed_clicks(ad_log(spark, base), ["arrival_ms", "ts_ms"]).select(
        _day("arrival_ms").alias("day"), (F.col("arrival_ms") - F.col("ts_ms")).alias("lag"))
    stats = clicks.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("lag").alias("min_ms"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_ms"))
    return stats.select(_label("day"), "clicks", "min_ms",
                        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                        F.col("q")[2].alias("p99_ms"), "max_ms")


def late_click_report(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per (arrival day, event day) and the largest lag in each pair."""
    clicks = typed_clicks(ad_log(spark, base), ["arrival_ms", "ts_ms"]).select(
        _day("arrival_ms").alias("arrival_day"), _day("ts_ms").alias("event_day"),
        (F.col("arrival_ms") - F.col("ts_ms")).alias("lag"))
    pairs = clicks.groupBy("arrival_day", "event_day").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("lag").alias("max_lag_ms"))
    return pairs.select(_label("arrival_day"), _label("event_day"), "clicks", "max_lag_ms")


def clicks_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per three-second arrival batch, day, area and ad."""
    clicks = typed_clicks(ad_log(spark, base), ["arrival_ms", "ts_ms", "area", "ad_id"]).select(
        bucket_start(F.col("arrival_ms"), BATCH_MS).alias("batch_start_ms"),
        _day("ts_ms").alias("day"), "area", "ad_id")
    per_batch = clicks.groupBy("batch_start_ms", "day", "area", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    return per_batch.select("batch_start_ms", _label("day"), "area", "ad_id", "clicks")


def ad_log_duplicate_report_of(records: DataFrame) -> DataFrame:
    """Per arrival day: rows, distinct records, re-read rows and re-sent records.

    A re-sent record carries the same payload bytes as a record with a smaller
    (partition, offset).  Per day, re-sent = records with a payload - payloads first seen that
    day; both terms are plain aggregates, so a payload repeated millions of times (an empty
    line, say) is merged map-side instead of landing whole in one task.
    """
    # Copies are exact, so grouping on the payload and day as well still gives one row per
    # record, and keeps the aggregate a hash aggregate (no variable-width buffers).
    per_record = (records
                  .select("partition", "offset", "value",
                          unix_day(epoch_ms(F.col("timestamp"))).alias("d"))
                  .groupBy("partition", "offset", "value", "d")
                  .agg(F.count(F.lit(1)).alias("copies")))
    per_day = per_record.groupBy("d").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count("value").alias("with_payload"))
    first_seen = (per_record.where(F.col("value").isNotNull())
                  .groupBy("value")
                  .agg(F.min(F.struct("partition", "offset", "d")).alias("first"))
                  .groupBy(F.col("first.d").alias("d"))
                  .agg(F.count(F.lit(1)).alias("first_payloads")))
    joined = per_day.join(first_seen, "d", "left")
    return joined.select(
        F.date_from_unix_date("d").cast("string").alias("day"),
        "rows", "records",
        (F.col("rows") - F.col("records")).alias("reread_rows"),
        (F.col("with_payload") - F.coalesce("first_payloads", F.lit(0))).cast("long")
        .alias("resent_records"))


def ad_log_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """How many rows per arrival day are re-reads and how many records are re-sent lines."""
    return ad_log_duplicate_report_of(ad_log(spark, base))


# --------------------------------------------------------------------------------------
# Last-hour trend
# --------------------------------------------------------------------------------------

def last_refresh_end(records: DataFrame) -> int | None:
    """End of the six-second refresh holding the newest arrival: the snapshot's as_of.

    Computed eagerly as one number, so that the trend's time filter is a literal that reaches
    the Parquet scan as a pushed filter (row groups outside the hour are skipped).
    """
    newest = records.agg(F.max(epoch_ms(F.col("timestamp"))).alias("m")).first()["m"]
    if newest is None:
        return None
    return (newest // REFRESH_MS + 1) * REFRESH_MS


def click_trend_as_of_of(records: DataFrame, as_of_ms: int | None,
                         length_ms: int = TREND_LENGTH_MS, hour24: bool = False) -> DataFrame:
    """Clicks per (ad, event minute) among records arriving in ``[as_of - length, as_of)``."""
    if as_of_ms is None:
        in_window = records.where(F.lit(False))
    else:
        # Compared on the raw timestamp column with (constant-folded) timestamp literals, so
        # the bounds reach the Parquet scan; exact, since arrival ms truncates microseconds.
        start = F.timestamp_millis(F.lit(as_of_ms - length_ms))
        end = F.timestamp_millis(F.lit(as_of_ms))
        ts = F.col("timestamp")
        in_window = records.where((ts >= start) & (ts < end))
    clicks = typed_clicks(in_window, ["ts_ms", "ad_id"]).select(
        "ad_id", minute_label(F.col("ts_ms"), hour24).alias("minute"))
    return clicks.groupBy("ad_id", "minute").agg(F.count(F.lit(1)).alias("clicks"))


def click_trend_last_hour(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per ad and 12-hour clock minute among records of the log's last hour."""
    records = ad_log(spark, base)
    return click_trend_as_of_of(records, last_refresh_end(records))


def click_trend_24h(spark: SparkSession, base: str) -> DataFrame:
    """The last-hour trend with 24-hour minute labels."""
    records = ad_log(spark, base)
    return click_trend_as_of_of(records, last_refresh_end(records), hour24=True)


def click_trend_as_of(spark: SparkSession, base: str, as_of_ms: int | None = None,
                      length_ms: int = TREND_LENGTH_MS) -> DataFrame:
    """The trailing trend for any moment; defaults to the snapshot of the last refresh."""
    records = ad_log(spark, base)
    if as_of_ms is None:
        as_of_ms = last_refresh_end(records)
    return click_trend_as_of_of(records, as_of_ms, length_ms)


def click_trend_event_clock(spark: SparkSession, base: str,
                            length_ms: int = TREND_LENGTH_MS) -> DataFrame:
    """Last-hour clicks per ad and minute, with the hour chosen on the event clock."""
    clicks = typed_clicks(ad_log(spark, base), ["ts_ms", "ad_id"])
    newest = clicks.agg(F.max("ts_ms").alias("m")).first()["m"]
    if newest is None:
        return clicks.where(F.lit(False)).select(
            "ad_id", F.lit("").alias("minute"), F.lit(0).cast("long").alias("clicks"))
    as_of = (newest // REFRESH_MS + 1) * REFRESH_MS
    recent = clicks.where(in_trailing_window(F.col("ts_ms"), as_of, length_ms))
    return (recent.select("ad_id", minute_label(F.col("ts_ms")).alias("minute"))
            .groupBy("ad_id", "minute").agg(F.count(F.lit(1)).alias("clicks")))


def click_panes_of(records: DataFrame, pane_ms: int = REFRESH_MS) -> DataFrame:
    clicks = typed_clicks(records, ["arrival_ms", "ts_ms", "ad_id"]).select(
        bucket_end(F.col("arrival_ms"), pane_ms).alias("pane_end_ms"), "ad_id",
        minute_label(F.col("ts_ms")).alias("minute"))
    return clicks.groupBy("pane_end_ms", "ad_id", "minute").agg(
        F.count(F.lit(1)).alias("clicks"))


def click_panes(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per six-second arrival pane, ad and minute label."""
    return click_panes_of(ad_log(spark, base))


def click_trend_history_of(records: DataFrame, length_ms: int = TREND_LENGTH_MS,
                           slide_ms: int = REFRESH_MS) -> DataFrame:
    """Every trailing-hour snapshot of the six-second refresh, for the whole log.

    Valid clicks are deduplicated on record identity (near-unique keys, evenly spread), then
    counted per (ad, minute, pane) with a map-side partial aggregate, so even an (ad, minute)
    pair holding a large share of the clicks reaches the next shuffle as one row per pane and
    task.  Pane counts are then turned into window counts by a running sum per key and block of
    windows (``windows_from_panes``), with work linear in the output.  The output itself is large
    (one row per window and key): a backfill job, not an interactive query.
    """
    clicks = typed_clicks(records, ["arrival_ms", "ts_ms", "ad_id"]).select(
        "ad_id", minute_label(F.col("ts_ms")).alias("minute"),
        bucket_end(F.col("arrival_ms"), slide_ms).alias("pane_end_ms"))
    panes = clicks.groupBy("ad_id", "minute", "pane_end_ms").agg(
        F.count(F.lit(1)).alias("clicks"))
    windows = windows_from_panes(panes, length_ms, slide_ms, ["ad_id", "minute"])
    return windows.select("window_end_ms", "ad_id", "minute", "clicks")


def click_trend_history(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot the six-second refresh of the last-hour trend would have shown."""
    return click_trend_history_of(ad_log(spark, base))
