"""Jobs that turn typed clicks into click lines, label them, or synthesize new ones.

Typed clicks (``ad_clicks``) become click lines ``ts_ms,area,city,user_id,ad_id`` for the
``ad_log`` topic.  A row is encodable when all five fields are present and no text field holds
',', CR or LF (empty strings are fine), so that parsing the line gives the fields back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clicks import encode_line, encode_reject_reason
from clicktide.functions.clock import minute_label, unix_day
from clicktide.session import scratch_dir
from clicktide.sources import generate
from clicktide.sources.tables import read_table
from clicktide.sources.topics import publish_click_lines

# The first instant of the stored feed's week, 2024-03-04T00:00:00Z, and its length.
FEED_START_MS = 1709510400000
FEED_SPAN_MS = 7 * 86_400_000
DEFAULT_SEED = 42
CLICK_TOPIC = "ad_log"

_FIELDS = ("ts_ms", "area", "city", "user_id", "ad_id")


def _line(df: DataFrame) -> F.Column:
    return encode_line(*[F.col(c) for c in _FIELDS])


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Every typed click with its line (null when not encodable) and ``ok``."""
    return clicks.select("click_id", _line(clicks).alias("value")).withColumn(
        "ok", F.col("value").isNotNull())


def publishable_lines(clicks: DataFrame) -> DataFrame:
    """One (click_id, value) per distinct encodable click; repeated exports are sent once.

    Repeats of a click id are exact copies, so a hash ``distinct`` removes them.
    """
    lines = clicks.select("click_id", _line(clicks).alias("value"))
    return lines.where(F.col("value").isNotNull()).distinct()


def encode_rejects(clicks: DataFrame) -> DataFrame:
    """Typed clicks that cannot be encoded, with the reason."""
    reason = encode_reject_reason(*[F.col(c) for c in _FIELDS])
    return clicks.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def time_labels(clicks: DataFrame) -> DataFrame:
    """Add event_time, day, minute (12-hour) and minute24 to typed clicks; null with ts_ms."""
    ms = F.col("ts_ms")
    return clicks.select(
        "click_id", "ts_ms",
        F.timestamp_millis(ms).alias("event_time"),
        F.date_from_unix_date(unix_day(ms)).cast("string").alias("day"),
        minute_label(ms).alias("minute"),
        minute_label(ms, hour24=True).alias("minute24"),
        "area", "city", "user_id", "ad_id")


# --------------------------------------------------------------------------------------

def click_log_encode(spark: SparkSession, base: str) -> DataFrame:
    """Encode every stored typed click as a click line, refusing rows that would not parse."""
    return encode_clicks(read_table(spark, base, "ad_clicks"))


def click_time_labels(spark: SparkSession, base: str) -> DataFrame:
    """Event instant, day label and both minute labels for every stored typed click."""
    return time_labels(read_table(spark, base, "ad_clicks"))


def click_feed_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the stored typed clicks to the click topic, and return what was sent.

    The records land in a new folder under the session's shared one, beside a quarantine of the
    clicks that have no line.  ``publish_typed_clicks`` sends to brokers or a given folder.
    """
    clicks, folder = read_table(spark, base, "ad_clicks"), scratch_dir(spark, "published-clicks")
    publish_typed_clicks(clicks, CLICK_TOPIC, f"{folder}/quarantine",
                         landing_path=f"{folder}/landing")
    return publishable_lines(clicks)


# Draw shares are within 1% of the weights from this many clicks on.
DEFAULT_CLICKS = 100_000


def generate_clicks(spark: SparkSession, base: str, n: int = DEFAULT_CLICKS,
                    seed: int = DEFAULT_SEED, start_ms: int = FEED_START_MS,
                    step_ms: int | None = None) -> DataFrame:
    """Synthetic clicks drawn from the stored city list.

    By default the clicks are spread evenly over the feed's week.
    """
    if step_ms is None:
        step_ms = max(1, FEED_SPAN_MS // max(n, 1))
    cities = read_table(spark, base, "cities")
    return generate.generate_clicks(spark, cities, n, seed, start_ms, step_ms)


def mock_click_feed(spark: SparkSession, base: str, n: int = DEFAULT_CLICKS,
                    seed: int = DEFAULT_SEED, start_ms: int = FEED_START_MS,
                    step_ms: int | None = None) -> DataFrame:
    """Publish synthetic clicks to the click topic, and return them with their click lines.

    The records land in a new folder under the session's shared one.
    """
    lines = generate.mock_click_lines(generate_clicks(spark, base, n, seed, start_ms, step_ms))
    publish_click_lines(lines.select("value"), CLICK_TOPIC,
                        landing_path=f"{scratch_dir(spark, 'mock-clicks')}/landing")
    return lines


def city_draw_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each stored city's probability of being drawn; fails on an invalid weight list."""
    return generate.city_draw_shares(read_table(spark, base, "cities"))


def publish_typed_clicks(clicks: DataFrame, topic: str, quarantine_path: str,
                         servers: str | None = None, landing_path: str | None = None) -> None:
    """Publish encodable clicks as keyless records and quarantine the others with a reason.

    The quarantine is written first, so a failed publish never loses the rejected rows.
    """
    encode_rejects(clicks).write.mode("append").parquet(quarantine_path)
    publish_click_lines(publishable_lines(clicks).select("value"), topic, servers, landing_path)
