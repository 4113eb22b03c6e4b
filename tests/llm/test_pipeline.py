"""The corpus pipeline on the smallest stored documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from clicktide.llm.components import stored


def test_every_stage_takes_effect_and_keeps_the_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, base), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    done = corpus_pipeline.run(spark, base)
    assert done.columns == columns + ["tokens", "n_tokens"]
    assert done.count() == counts[-1]
    assert done.where("n_tokens <> octet_length(tokens) / 4").count() == 0


def test_odd_rows_and_clashing_columns_come_through(spark):
    """Null and repeated texts, a table without rows, and columns named like the operators' own."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    good = spark.read.parquet(f"{base}/documents.parquet").join(
        spark.read.parquet(f"{base}/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id", "left_semi")
    names = ["score", "leaks", "kept", "n_bytes", "n_removed", "n_spans", "size", "key"]
    docs = good.select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "é"), (-4, "é")], "doc_id long, text string"))
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), base).count() == 0
        docs = stored(stage(spark, docs, base), "stage")
    rows = docs.collect()
    assert docs.columns == ["doc_id", "text", *names] and len(rows) > 20
    assert all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)


def test_cuts_leave_whole_characters(spark):
    notice = "é" * 60
    docs = spark.createDataFrame([(1, notice + " one"), (2, "b" + "Ã" + notice + "� two")],
                                 "doc_id long, text string")
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [row.text for row in found] == [notice + " one", "bÃ� two"]
