"""Chains of lines and words: exact marginals, held-out labels, and odd tables."""

import itertools
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from clicktide.llm import crf, quality, toxicity
from clicktide.llm.batches import add_from_text

SCHEMA = "doc_id long, text string, score string"


def test_marginals_by_brute_force():
    draw = np.random.default_rng(5)
    chain = crf.Chain(draw.normal(size=6), draw.normal(size=(2, 2)), 0.7)
    features, starts = draw.integers(0, 6, (9, 2)), np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    scores, total, ones = chain.scores(features), 0.0, np.zeros(9)
    for labels in itertools.product([0, 1], repeat=9):
        value = sum(s for s, y in zip(scores, labels) if y)
        for i, y in enumerate(labels):
            value += (chain.start * y) if starts[i] else chain.transitions[labels[i - 1], y]
        total += np.exp(value)
        ones += np.exp(value) * np.array(labels)
    assert np.allclose(chain.marginals(features, starts), ones / total)


@pytest.mark.parametrize("score, label, least", [
    (quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.8)])
def test_held_out_documents_are_ranked_by_their_label(spark, score, label, least):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", label)
    rows = score(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (rows.loc[rows[label] == value, "score"].to_numpy() for value in (1, 0))
    assert (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean() >= least


def test_toxic_words_that_few_documents_use(spark):
    # Made-up texts: harmless words, and two sets of invented insults, one of them rare.
    draw = np.random.default_rng(3)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("rin", "sol", "tam", "vek")]
    common, rare = ["grobnak", "ulfwitz"], ["zyxomur", "qwibbel"]

    def text(*more):
        return " ".join(draw.permutation([*draw.choice(plain, 20), *more]))

    texts = ([text(*common) for _ in range(400)] + [text(*rare) for _ in range(7)]
             + [text() for _ in range(900)])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 407)) for i in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = [text(rare[0]), text(rare[1]), text(common[0]), text()]
    score, spans = model.apply([t.encode() for t in new])
    assert [s >= toxicity.THRESHOLD for s in score] == [True, True, True, False]
    assert [[t[s["start"]:s["end"]] for s in own] for t, own in zip(new, spans)] == [
        [rare[0]], [rare[1]], [common[0]], []]


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a\n\nb " * 9000, "x"),
                                  (3, "a\n\nb " * 9000, "x")], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        for fit, add in ((quality.fit_quality, quality.add_quality),
                         (toxicity.fit_toxicity, toxicity.add_toxicity)):
            found = add(docs, fit(docs, known)).collect()
            assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
            assert add(docs.limit(0), fit(docs.limit(0), known)).count() == 0


def test_texts_of_a_batch_are_read_a_slice_at_a_time():
    class Docs:
        columns = ["doc_id", "text"]
        schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])

        def drop(self, *names):
            return self

        def mapInArrow(self, run, schema):
            return run

    texts = [None] + ["é" * 500_000] * 32
    batch = pa.RecordBatch.from_pydict({"doc_id": range(33), "text": texts})
    run = add_from_text(Docs(), T.StructType([T.StructField("size", T.LongType())]),
                        lambda part: [[len(text) for text in part]])
    tracemalloc.start()
    sizes = [size for rows in run(iter([batch])) for size in rows.column(2).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [0] + [1_000_000] * 32 and peak < 16_000_000
