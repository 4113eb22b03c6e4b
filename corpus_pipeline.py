"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage takes the documents that the one before it kept, and is written to the session's
shared folder before the next one starts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clicktide.llm.bpe import add_tokens, read_vocabulary
from clicktide.llm.components import stored
from clicktide.llm.decontaminate import add_leaks
from clicktide.llm.jaccard import near_duplicates
from clicktide.llm.quality import THRESHOLD, add_quality, fit_quality, training_labels
from clicktide.llm.suffixes import remove_repeats
from clicktide.sources.tables import read_table


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` in one, ``others``, so that none has the
    name of a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(
        F.lit(True).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, from rows that ``set_aside`` made."""
    return found.select(*(c if c in ("doc_id", "text") else F.col("others").getField(c).alias(c)
                          for c in docs.columns))


@F.pandas_udf(T.StringType())
def whole_characters(text: pd.Series) -> pd.Series:
    """UTF-8 as text, without the bytes of characters that a cut went through."""
    return text.map(lambda t: t and bytes(t).decode("utf-8", "ignore"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    model = fit_quality(docs, training_labels(read_table(spark, base, "labels")))
    return put_back(add_quality(set_aside(docs), model).where(F.col("score") >= THRESHOLD), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document of which nothing is left goes."""
    left = remove_repeats(set_aside(docs)).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(whole_characters("kept"))
    cut = put_back(left.withColumn("text", text), docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return put_back(add_leaks(set_aside(docs), read_table(spark, base, "benchmark")).where(
        F.size("leaks") == 0), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add each text's token ids and their number."""
    return add_tokens(docs, read_vocabulary()).withColumn(
        "n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
