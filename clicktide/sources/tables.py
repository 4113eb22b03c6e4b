"""Stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The topic connector's record layout.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TYPED_CLICK_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
])

QUEUED_VALUE_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("value", T.IntegerType()),
])

CITY_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

SCHEMAS = {
    "ad_log": TOPIC_SCHEMA,
    "word_log": TOPIC_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "ad_clicks": TYPED_CLICK_SCHEMA,
    "queued_values": QUEUED_VALUE_SCHEMA,
    "cities": CITY_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
