"""Batch word-count jobs over the stored text feeds and the ``spark`` topic table.

Tokens follow ``clicktide.functions.text.split_tokens``: the socket feed splits on single
spaces, the receiver feed on tabs.  Words are exact strings (case, punctuation and Unicode
form kept).  Batches are three-second buckets of the arrival clock.

Counting plans explode tokens map-side and aggregate with a partial (map-side) step, so a very
frequent word costs one shuffled row per task; the sliding windows copy each token into its
two windows before that partial step, keeping the job at one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import HOUR_MS, epoch_ms, unix_day
from clicktide.functions.text import SPACE, TAB, is_blank, split_tokens, token_count
from clicktide.operators.carry import batch_index, carry_forward
from clicktide.operators.ranking import top_k
from clicktide.operators.sketches import heavy_hitters
from clicktide.operators.records import distinct_records
from clicktide.operators.tokens import explode_tokens
from clicktide.operators.windows import bucket_start, sliding_counts
from clicktide.sources.tables import read_table

BATCH_MS = 3_000
WINDOW_MS = 6_000
FEED_SEPARATORS = {"socket": SPACE, "receiver": TAB}


def feed_lines(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Lines of one feed with their arrival in epoch ms; the feed filter reaches the scan."""
    lines = read_table(spark, base, "text_lines").where(F.col("feed") == F.lit(feed))
    return lines.select("line_id", epoch_ms(F.col("arrival")).alias("arrival_ms"), "value")


def tokens_of(lines: DataFrame, sep: str, pos: bool = False) -> DataFrame:
    return explode_tokens(lines, "value", sep, "token", "pos" if pos else None)


def _batched(tokens: DataFrame) -> DataFrame:
    return tokens.select(bucket_start(F.col("arrival_ms"), BATCH_MS).alias("batch_start_ms"),
                         F.col("token").alias("word"))


def per_batch_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per (batch_start_ms, word)."""
    return _batched(tokens).groupBy("batch_start_ms", "word").agg(
        F.count(F.lit(1)).alias("n"))


def sorted_batch_counts(counts: DataFrame) -> DataFrame:
    """Add ``pos``: the word's place in its batch in binary (UTF-8 byte) order, from 1."""
    w = Window.partitionBy("batch_start_ms").orderBy("word")
    return counts.withColumn("pos", F.row_number().over(w).cast("int"))


# --------------------------------------------------------------------------------------

def tokenize_space(spark: SparkSession, base: str) -> DataFrame:
    """One row per space-separated token of the socket feed: line_id, pos, token."""
    tokens = tokens_of(feed_lines(spark, base, "socket"), SPACE, pos=True)
    return tokens.select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def tokenize_tab(spark: SparkSession, base: str) -> DataFrame:
    """One row per tab-separated token of the receiver feed; spaces stay inside tokens."""
    tokens = tokens_of(feed_lines(spark, base, "receiver"), TAB, pos=True)
    return tokens.select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per three-second arrival batch of the socket feed."""
    return per_batch_counts(tokens_of(feed_lines(spark, base, "socket"), SPACE))


def word_count_total(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences of each space-separated word across the socket feed."""
    tokens = tokens_of(feed_lines(spark, base, "socket"), SPACE)
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def sorted_word_count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch counts of tab-separated receiver tokens, numbered in word order."""
    counts = per_batch_counts(tokens_of(feed_lines(spark, base, "receiver"), TAB))
    return sorted_batch_counts(counts)


def running_word_count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """After every batch of the socket feed, each word's total so far (all words seen)."""
    lines = feed_lines(spark, base, "socket")
    counts = per_batch_counts(tokens_of(lines, SPACE))
    running = F.sum("n").over(Window.partitionBy("word").orderBy("batch_start_ms")
                              .rowsBetween(Window.unboundedPreceding, 0))
    changes = counts.select("word", "batch_start_ms", running.cast("long").alias("n"))
    batches = lines.select(bucket_start(F.col("arrival_ms"), BATCH_MS).alias("batch_start_ms"))
    index = batch_index(batches, "batch_start_ms")
    return carry_forward(changes, ["word"], "batch_start_ms", index).select(
        "batch_start_ms", "word", "n")


def word_count_sliding_of(lines: DataFrame) -> DataFrame:
    tokens = tokens_of(lines, SPACE).withColumnRenamed("token", "word")
    return sliding_counts(tokens, F.col("arrival_ms"), WINDOW_MS, BATCH_MS, ["word"], "n")


def word_count_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Word counts over six-second windows sliding by three seconds."""
    return word_count_sliding_of(feed_lines(spark, base, "socket"))


def top_words_sliding(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each sliding window; ties by smaller word."""
    counts = word_count_sliding_of(feed_lines(spark, base, "socket"))
    ranked = top_k(counts, ["window_end_ms"], "n", "word", k)
    return ranked.select("window_end_ms", F.col("rnk").cast("int").alias("rnk"), "word", "n")


def approx_top_words(spark: SparkSession, base: str, phi: float = 0.005,
                     counters: int = 4000) -> DataFrame:
    """Words above ``phi`` of all socket-feed tokens, with estimated counts, in bounded memory.

    With 4,000 counters an estimate is at most 1/4001 of all tokens below the true count.
    """
    tokens = tokens_of(feed_lines(spark, base, "socket"), SPACE).select(
        F.col("token").alias("word"))
    return heavy_hitters(tokens, [], "word", phi, counters, "n_est")


def approx_distinct_words_per_hour(spark: SparkSession, base: str,
                                   lg_config_k: int = 12) -> DataFrame:
    """Exact token count and estimated vocabulary per arrival hour of the socket feed.

    Lines without tokens still make their hour appear (``explode_outer``); the HLL sketch per
    hour has bounded size whatever the vocabulary.
    """
    lines = feed_lines(spark, base, "socket")
    tokens = lines.select(bucket_start(F.col("arrival_ms"), HOUR_MS).alias("hour_start_ms"),
                          F.explode_outer(split_tokens(F.col("value"), SPACE)).alias("token"))
    per_hour = tokens.groupBy("hour_start_ms").agg(
        F.count("token").alias("tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg(
            F.concat(F.lit("="), "token"), lg_config_k)).alias("est"))
    return per_hour.select("hour_start_ms", "tokens",
                           F.least(F.col("est"), F.col("tokens")).cast("long").alias("words_est"))


def text_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts of null, empty and separator-only lines per feed, tokens and longest line."""
    lines = read_table(spark, base, "text_lines")
    value = F.col("value")
    feed = F.col("feed")
    sep_case = [(feed == F.lit(name), sep) for name, sep in FEED_SEPARATORS.items()]
    tokens = F.lit(0)
    blank = F.lit(False)
    for cond, sep in reversed(sep_case):
        tokens = F.when(cond, token_count(value, sep)).otherwise(tokens)
        blank = F.when(cond, is_blank(value, sep)).otherwise(blank)
    per_day = lines.groupBy(
        F.date_from_unix_date(unix_day(epoch_ms(F.col("arrival")))).cast("string").alias("day"),
        "feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(value.isNull()).alias("null_lines"),
        F.count_if(value == F.lit("")).alias("empty_lines"),
        F.count_if(F.coalesce(blank, F.lit(False))).alias("blank_lines"),
        F.sum(tokens).cast("long").alias("tokens"),
        F.max(F.char_length(value)).cast("int").alias("max_chars"))
    return per_day


def record_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch word counts over the ``spark`` topic records, each record counted once."""
    records = read_table(spark, base, "word_log")
    distinct = distinct_records(
        records.select("partition", "offset", "timestamp", "value"), ["partition", "offset"])
    lines = distinct.select(epoch_ms(F.col("timestamp")).alias("arrival_ms"),
                            F.col("value").cast("string").alias("value"))
    return per_batch_counts(tokens_of(lines, SPACE))
