"""Batch jobs on how users click and how rankings move, over the stored ``ad_log`` topic table.

Valid clicks and record identity are those of ``clicktide.plans.clicks``.  A single user, ad or
area may hold a large share of all clicks: every job first counts per narrow key, which merges
such clicks before the shuffle, and orders only these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import DAY_MS, HOUR_MS, day_of, floor_div, floor_to, unix_day
from clicktide.operators.overlap import shared_owners
from clicktide.operators.parse import typed_clicks
from clicktide.operators.ranking import top_k
from clicktide.operators.records import RECORD_KEYS, distinct_records
from clicktide.operators.running_topk import running_changes, running_top_k
from clicktide.operators.windows import bucket_start
from clicktide.session import scratch_dir
from clicktide.sources.tables import read_table

BATCH_MS = 3_000
SESSION_GAP_MS = 1_800_000
# Room for the clicks of one day, area and arrival hour in a click's place in order.
HOUR_PLACES = 10_000_000_000


def ad_area_share_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each ad's share of its area's clicks per hour, beside its share an hour earlier.

    Every count is also sent to the next hour as that hour's previous count, so one aggregate
    compares both hours without joining the counts with themselves.
    """
    hour = floor_to(F.col("ts_ms"), HOUR_MS)
    counts = typed_clicks(read_table(spark, base, "ad_log"), ["ts_ms", "area", "ad_id"]).groupBy(
        hour.alias("hour"), "area", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    spread = counts.select("area", "ad_id", F.inline(F.array(
        F.struct(F.col("hour").alias("hour_start_ms"), F.col("n").alias("clicks"),
                 none.alias("before")),
        F.struct((F.col("hour") + HOUR_MS).alias("hour_start_ms"), none.alias("clicks"),
                 F.col("n").alias("before")))))
    sums = [F.sum(c).cast("long").alias(c) for c in ("clicks", "before")]
    per_ad = spread.groupBy("hour_start_ms", "area", "ad_id").agg(*sums)
    per_area = per_ad.groupBy("hour_start_ms", "area").agg(
        F.sum("clicks").alias("area_clicks"), F.sum("before").alias("area_before"))
    return per_ad.where("clicks > 0").join(per_area, ["hour_start_ms", "area"]).select(
        "hour_start_ms", "area", "ad_id", "clicks",
        (F.col("clicks") / F.col("area_clicks")).alias("share"),
        F.when(F.col("area_before") > 0, F.col("before") / F.col("area_before"))
        .alias("prev_share"))


def user_click_sessions(spark: SparkSession, base: str,
                        gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each user: clicks that follow one another within ``gap_ms``.

    Clicks of one slot of ``gap_ms`` always belong to the same visit, so a slot becomes one row with
    its different ads and areas.  Only slots are put in order, so even a user with a third of all
    clicks has few rows to order.  Clicks are shuffled once by user and slot, and slots once by user.
    """
    clicks = typed_clicks(read_table(spark, base, "ad_log"), ["ts_ms", "user_id", "ad_id", "area"],
                          dedupe=False).withColumn("slot", floor_div(F.col("ts_ms"), gap_ms))
    # Copies of a record have the same user and slot.
    slots = distinct_records(clicks.repartition("user_id", "slot")).groupBy("user_id", "slot").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"),
        F.collect_set("ad_id").alias("ads"), F.collect_set("area").alias("areas"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(pause.isNull() | (pause > gap_ms), F.col("first")))
    visits = starts.withColumn("session_start_ms", F.last("start", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))

    def marked(names: str, is_ad: bool) -> F.Column:
        return F.transform(names, lambda name: F.struct(F.lit(is_ad).alias("is_ad"), name.alias("name")))

    seen = visits.select("user_id", "session_start_ms", "clicks", "last", F.posexplode(
        F.concat(marked("ads", True), marked("areas", False))).alias("place", "of"))
    # A slot's clicks count with its first name only.
    per_name = seen.groupBy("user_id", "session_start_ms", "of.is_ad", "of.name").agg(
        F.sum(F.when(F.col("place") == 0, F.col("clicks"))).alias("clicks"), F.max("last").alias("last"))
    return per_name.groupBy("user_id", "session_start_ms").agg(
        F.max("last").alias("session_end_ms"), F.sum("clicks").cast("long").alias("clicks"),
        F.count_if("is_ad").alias("ads"), F.count_if(~F.col("is_ad")).alias("areas"))


def abuse_filtered_clicks(spark: SparkSession, base: str, max_clicks: int = 5,
                          blocked_path: str | None = None) -> DataFrame:
    """Daily clicks per ad, with and without users who clicked one ad too often that day.

    The blocked users of each day are written to ``blocked_path``, by default a new folder under
    the session's shared one.
    """
    path = blocked_path or scratch_dir(spark, "blocked-users")
    per_user = typed_clicks(read_table(spark, base, "ad_log"), ["ts_ms", "ad_id", "user_id"]).groupBy(
        day_of(F.col("ts_ms")).alias("day"), "ad_id", "user_id").agg(F.count(F.lit(1)).alias("clicks"))
    per_user.where(F.col("clicks") > max_clicks).groupBy("day", "user_id").agg(
        F.max("clicks").alias("most_clicks")).write.mode("overwrite").parquet(path)
    blocked = spark.read.parquet(path).select("day", "user_id", F.lit(True).alias("blocked"))
    kept = F.when(F.col("blocked").isNull(), F.col("clicks")).otherwise(0)
    return per_user.join(blocked, ["day", "user_id"], "left").groupBy("day", "ad_id").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.sum(kept).cast("long").alias("kept_clicks"),
        F.count("blocked").alias("blocked_users")).withColumn("day", F.col("day").cast("string"))


def top_ads_rank_changes(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Ads that enter, leave or move within the top ``k`` of a day and area, per arrival batch.

    The log holds changes only, and thus grows with these, not with the number of batches.
    """
    group = ["day", "area"]
    counts = typed_clicks(read_table(spark, base, "ad_log"),
                          ["arrival_ms", "ts_ms", "area", "ad_id"]).groupBy(
        bucket_start(F.col("arrival_ms"), BATCH_MS).alias("batch_start_ms"),
        day_of(F.col("ts_ms")).alias("day"), "area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    totals = running_changes(counts, group, "ad_id", "batch_start_ms", "clicks")
    tops = running_top_k(totals, group, "ad_id", "batch_start_ms", "clicks", k)
    in_order = Window.partitionBy(*group).orderBy("batch_start_ms")
    pairs = tops.select(
        "*", F.coalesce(F.lag("items").over(in_order), F.array().cast("array<string>")).alias("old"),
        F.lag("counts").over(in_order).alias("old_counts")).where("items <> old")

    def rank(ads: str) -> F.Column:
        return F.nullif(F.array_position(ads, F.col("ad_id")), F.lit(0)).cast("int")

    moved = pairs.withColumn("ad_id", F.explode(F.array_union("items", "old"))).withColumns(
        {"old_rnk": rank("old"), "new_rnk": rank("items")}).where("not old_rnk <=> new_rnk")
    # An ad that dropped out may have grown in the same batch; its total is then a new one.
    return moved.join(totals, [*group, "batch_start_ms", "ad_id"], "left").select(
        "batch_start_ms", F.col("day").cast("string").alias("day"), "area", "ad_id", "old_rnk",
        "new_rnk", F.coalesce("clicks", F.get("old_counts", F.col("old_rnk") - 1)).alias("clicks"))


def late_click_rank_changes(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """How many late clicks changed the top ``k`` ads of a day and area after the day's end.

    A click raises its ad by at most one count, so the ranking changes only if the ad now stands
    before the next one and did not before.  The top ``k + 1`` after each late click tell that.
    """
    group = ["day", "area"]
    clicks = typed_clicks(read_table(spark, base, "ad_log"),
                          ["arrival_ms", "ts_ms", "area", "ad_id"], [*RECORD_KEYS, "timestamp"])
    dated = clicks.withColumns({
        "day": day_of(F.col("ts_ms")),
        "late": F.col("arrival_ms") >= (unix_day(F.col("ts_ms")) + 1).cast("long") * DAY_MS})
    on_time = dated.where("not late").groupBy(*group, "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    hour = floor_div(F.col("arrival_ms"), HOUR_MS)
    in_order = Window.partitionBy(*group, hour).orderBy("timestamp", *RECORD_KEYS)
    late = dated.where("late").select(
        *group, "ad_id", (hour * HOUR_PLACES + F.row_number().over(in_order)).alias("place"))
    # The counts at the end of the day come before all late clicks.
    first = F.lit(-(1 << 62)).cast("long")
    steps = on_time.withColumn("place", first).unionByName(
        late.withColumn("clicks", F.lit(1).cast("long")))
    totals = running_changes(steps, group, "ad_id", "place", "clicks")
    tops = running_top_k(totals, group, "ad_id", "place", "clicks", k + 1, HOUR_PLACES)
    at = F.array_position("items", F.col("ad_id"))
    after, n_after = F.get("items", F.col("at").cast("int")), F.get("counts", F.col("at").cast("int"))
    overtook = (n_after > F.col("clicks") - 1) | (
        (n_after == F.col("clicks") - 1) & (after < F.col("ad_id")))
    changed = late.join(totals, [*group, "ad_id", "place"]).join(tops, [*group, "place"]).withColumn(
        "at", at).where(F.col("at").between(1, k) & (
            (F.col("clicks") == 1) | F.coalesce(overtook, F.lit(False)))).groupBy(*group).agg(
        F.count(F.lit(1)).alias("rank_changes"))
    per_group = dated.groupBy(*group).agg(F.count_if("late").alias("late_clicks"))
    return per_group.join(changed, group, "left").select(
        F.col("day").cast("string").alias("day"), "area", "late_clicks",
        F.coalesce("rank_changes", F.lit(0)).cast("long").alias("rank_changes"))


def related_ads(spark: SparkSession, base: str, k: int = 10, least_shared: int = 2) -> DataFrame:
    """For each ad, the ``k`` ads whose clickers overlap most with its own.

    ``similarity`` is the number of users who clicked both ads, by those who clicked either.
    Pairs with fewer than ``least_shared`` common users are left out: they say too little.
    """
    path = scratch_dir(spark, "ad-users")
    # Copies of a record need no care of their own: each ad and user count once.
    typed_clicks(read_table(spark, base, "ad_log"), ["ad_id", "user_id"], keys=[],
                 dedupe=False).distinct().write.parquet(path)
    used = spark.read.schema("ad_id string, user_id string").parquet(path)
    pairs = shared_owners(used, "ad_id", "user_id").where(F.col("shared") >= least_shared)
    both = pairs.select("shared", F.inline(F.array(
        F.struct(F.col("a").alias("ad_id"), F.col("b").alias("related_ad_id")),
        F.struct(F.col("b").alias("ad_id"), F.col("a").alias("related_ad_id")))))
    users = used.groupBy("ad_id").agg(F.count(F.lit(1)).alias("users"))
    related = users.select(F.col("ad_id").alias("related_ad_id"), F.col("users").alias("related_users"))
    scored = both.join(users, "ad_id").join(related, "related_ad_id").select(
        "ad_id", "related_ad_id", F.col("shared").alias("shared_users"),
        (F.col("shared") / (F.col("users") + F.col("related_users") - F.col("shared")))
        .alias("similarity"))
    return top_k(scored, ["ad_id"], "similarity", "related_ad_id", k).select(
        "ad_id", "rnk", "related_ad_id", "shared_users", "similarity")
