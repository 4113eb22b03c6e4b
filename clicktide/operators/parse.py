"""Turning topic records into typed clicks, and setting bad records aside.

``typed_clicks`` is the single definition of a valid click that every click job uses: one row
per distinct record whose payload is a valid click line.  ``click_rejects`` is its complement:
every distinct record lands in exactly one of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions import clicks as rules
from clicktide.functions.clock import day_of, epoch_ms, minute_label, unix_day
from clicktide.operators.records import RECORD_KEYS, distinct_records

CLICK_COLUMNS = ("ts_ms", "area", "city", "user_id", "ad_id")


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``arrival_ms``, the parsed click fields and ``reason`` (null when valid).

    ``records`` has the topic connector schema (at least value and timestamp).  Field values
    are only meaningful where ``reason`` is null.
    """
    text = rules.payload_text(F.col("value"))
    fields = rules.leading_fields(text)
    return records.select(
        "*",
        epoch_ms(F.col("timestamp")).alias("arrival_ms"),
        rules.parse_ts(rules.ts_text(text)).alias("ts_ms"),
        rules.field(fields, 1).alias("area"),
        rules.field(fields, 2).alias("city"),
        rules.field(fields, 3).alias("user_id"),
        rules.field(fields, 4).alias("ad_id"),
        rules.reject_reason(F.col("value")).alias("reason"))


def typed_clicks(records: DataFrame, columns: Sequence[str] | None = None,
                 keys: Sequence[str] = RECORD_KEYS, dedupe: bool = True) -> DataFrame:
    """Valid clicks, one row per distinct record.

    ``columns`` picks from ``arrival_ms`` (record timestamp in epoch ms), ``ts_ms`` (event
    time), ``area``, ``city``, ``user_id`` and ``ad_id`` (default: all); the record keys are
    always kept.  Invalid records are filtered in the scan's codegen stage with one cheap
    predicate, and only the requested columns reach the identity shuffle.
    """
    wanted = list(columns) if columns is not None else ["arrival_ms", *CLICK_COLUMNS]
    unknown = set(wanted) - {"arrival_ms", *CLICK_COLUMNS}
    if unknown:
        raise ValueError(f"unknown click columns {sorted(unknown)}")
    text = rules.payload_text(F.col("value"))
    fields = rules.leading_fields(text)
    exprs = {
        "arrival_ms": epoch_ms(F.col("timestamp")),
        "ts_ms": rules.ts_text(text).try_cast("long"),
        "area": rules.field(fields, 1),
        "city": rules.field(fields, 2),
        "user_id": rules.field(fields, 3),
        "ad_id": rules.field(fields, 4),
    }
    valid = (records.where(rules.is_valid_click(F.col("value")))
             .select(*keys, *[exprs[c].alias(c) for c in wanted]))
    return distinct_records(valid, keys) if dedupe else valid


def with_time_labels(clicks: DataFrame, ts_col: str = "ts_ms") -> DataFrame:
    """Add ``event_time`` (TIMESTAMP), ``day`` ('yyyy-MM-dd') and ``minute`` ('hh:mm'), UTC."""
    ms = F.col(ts_col)
    return clicks.withColumns({
        "event_time": F.timestamp_millis(ms),
        "day": F.date_from_unix_date(unix_day(ms)).cast("string"),
        "minute": minute_label(ms),
    })


def parsed_click_table(records: DataFrame) -> DataFrame:
    """The typed click table: record keys, event time, labels and the four text fields."""
    clicks = with_time_labels(typed_clicks(records))
    return clicks.select("partition", "offset", "ts_ms", "event_time", "day", "minute",
                         "area", "city", "user_id", "ad_id")


def click_rejects(records: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Distinct records that are not valid click lines, with the decoded payload and reason."""
    bad = (classify_records(records)
           .where(F.col("reason").isNotNull())
           .select(*keys, rules.payload_text(F.col("value")).alias("value"), "reason"))
    return distinct_records(bad, keys)


def record_outcomes(records: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Every distinct record with its arrival time and outcome: 'valid' or the reject reason."""
    outcome = (classify_records(records)
               .select(*keys, "arrival_ms",
                       F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")))
    return distinct_records(outcome, keys)


def compare_rejects(quarantine: DataFrame, records: DataFrame) -> DataFrame:
    """Records that a stream set aside against those that ``click_rejects`` lists.

    Counts both, and the ``unmatched`` ones that only one side has under a reason, for each UTC
    ``day`` of the record time and ``reason``.  A record counts once per side.
    """
    outcomes = record_outcomes(records).where("reason <> 'valid'")
    columns = [*RECORD_KEYS, "arrival_ms", "reason"]
    both = quarantine.select(*columns, F.lit(1).alias("set_aside"), F.lit(0).alias("listed")).unionByName(
        outcomes.select(*columns, F.lit(0).alias("set_aside"), F.lit(1).alias("listed")))
    per_record = both.groupBy(*columns).agg(F.max("set_aside").alias("set_aside"),
                                            F.max("listed").alias("listed"))
    return per_record.groupBy(day_of(F.col("arrival_ms")).cast("string").alias("day"), "reason").agg(
        F.sum("set_aside").alias("quarantined"), F.sum("listed").alias("rejected"),
        F.count_if(F.col("set_aside") != F.col("listed")).alias("unmatched"))
