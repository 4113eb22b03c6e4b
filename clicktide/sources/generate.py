"""Reproducible synthetic clicks drawn from a weighted city list.

Each click id gets three independent draws from seeded 64-bit hashes of (seed, field, id):
a city with probability weight / total weight, a user id from 100 to 105 and an ad id from 1
to 5, both bounds included.  A draw depends only on its id and the seed, never on how rows are
partitioned, so the same parameters give the same table on any cluster layout.

The city lookup is an equi-join on a draw bucket plus a range check, so it stays exact and
cheap whatever the number of cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clicks import encode_line

# Inclusive ranges of the drawn user and ad ids.
USER_RANGE = (100, 105)
AD_RANGE = (1, 5)


def _validate(cities: DataFrame) -> tuple[int, int]:
    """Number of cities and total weight; raises on an empty, negative or null weight list."""
    stats = cities.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weight").isNull()).alias("nulls"),
        F.count_if(F.col("weight") < 0).alias("negatives"),
        F.sum(F.col("weight").cast("long")).alias("total")).first()
    if stats["n"] == 0:
        raise ValueError("the city list is empty")
    if stats["nulls"]:
        raise ValueError("the city list has null weights")
    if stats["negatives"]:
        raise ValueError("the city list has negative weights")
    if not stats["total"]:
        raise ValueError("the city weights add up to zero")
    return int(stats["n"]), int(stats["total"])


def city_draw_shares(cities: DataFrame) -> DataFrame:
    """Every city row with its probability of being drawn (weight / total weight)."""
    _, total = _validate(cities)
    return cities.select("city_id", "city_name", "area", "weight",
                         (F.col("weight") / F.lit(float(total))).alias("share"))


def _draw(seed: int, field: str, modulus: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(modulus))


def _city_ranges(cities: DataFrame) -> DataFrame:
    # Four short columns for each city: one task orders them.
    order = Window.orderBy("city_id", "city_name", "area", "weight").rowsBetween(
        Window.unboundedPreceding, 0)
    return cities.select(
        "city_name", "area",
        (F.sum(F.col("weight").cast("long")).over(order) - F.col("weight")).alias("lo"),
        F.sum(F.col("weight").cast("long")).over(order).alias("hi"))


def generate_clicks(spark: SparkSession, cities: DataFrame, n: int, seed: int,
                    start_ms: int, step_ms: int, num_partitions: int | None = None) -> DataFrame:
    """``n`` synthetic clicks: id, ts_ms = start_ms + id * step_ms, area, city, user_id, ad_id."""
    count, total = _validate(cities)
    width = max(1, total // (4 * count))
    ranges = _city_ranges(cities).where(F.col("hi") > F.col("lo"))
    buckets = ranges.select(
        "city_name", "area", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / width).cast("long"),
                             F.floor((F.col("hi") - 1) / width).cast("long"))).alias("bucket"))
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(n)
    draws = ids.select(
        "id",
        (F.lit(start_ms) + F.col("id") * F.lit(step_ms)).alias("ts_ms"),
        _draw(seed, "city", total).alias("r"),
        (F.lit(USER_RANGE[0]) + _draw(seed, "user", USER_RANGE[1] - USER_RANGE[0] + 1))
        .cast("string").alias("user_id"),
        (F.lit(AD_RANGE[0]) + _draw(seed, "ad", AD_RANGE[1] - AD_RANGE[0] + 1))
        .cast("string").alias("ad_id"))
    draws = draws.withColumn("bucket", F.floor(F.col("r") / width).cast("long"))
    joined = draws.join(buckets, "bucket").where(
        (F.col("r") >= F.col("lo")) & (F.col("r") < F.col("hi")))
    return joined.select("id", "ts_ms", "area", F.col("city_name").alias("city"), "user_id",
                         "ad_id")


def mock_click_lines(clicks: DataFrame) -> DataFrame:
    """Generated clicks with their click line ``value``."""
    return clicks.withColumn("value", encode_line(F.col("ts_ms"), F.col("area"), F.col("city"),
                                                  F.col("user_id"), F.col("ad_id")))
