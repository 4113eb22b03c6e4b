"""Document quality from a chain of good and bad lines.

A linear-chain conditional random field labels every line good or bad from its own look (case,
signs, repeated words, length) and that of the lines beside it.  The lines' probabilities,
weighted by their length, make the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clicktide.llm import crf
from clicktide.llm.batches import add_from_text, labelled_sample, remainder
from clicktide.llm.words import BLANKS, slices, word_hashes
from clicktide.sources.tables import read_table

BINS = 9
KINDS = 7
N_FEATURES = 3 * KINDS * BINS
#: Labelled documents of either label that the model is fitted to.
SAMPLE = 3000
#: Documents below this score are rejected.
THRESHOLD = 0.7


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, text number and length of every line.  An empty text has one empty line."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(joined == 10)
    begins = np.append(0, ends[:-1] + 1)
    length = ends - begins
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    owner = np.searchsorted(offsets, begins, side="right") - 1

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(mask, dtype=np.int64))
        return (total[ends] - total[begins]) / np.maximum(length, 1)

    hashes, text, place, _ = word_hashes(texts, BLANKS)
    line = np.searchsorted(ends, offsets[text] + place)
    again = np.zeros(len(line))
    for back in (1, 2):
        again[back:] += (hashes[back:] == hashes[:-back]) & (line[back:] == line[:-back])
    words = np.bincount(line, minlength=len(ends))
    repeated = np.bincount(line, again > 0, len(ends)) / np.maximum(words, 1)
    letters = (joined | 32) - 97 < 26
    signs = (joined > 32) & (joined < 127) & ~letters & ~((joined >= 48) & (joined < 58))
    mild = np.isin(joined, np.frombuffer(b".,'-", np.uint8))
    shares = [share((joined >= 65) & (joined <= 90)), share(signs & ~mild), share(mild),
              share((joined >= 48) & (joined < 58)), repeated]
    columns = [np.ceil(np.sqrt(s) * (BINS - 2)) for s in shares]
    columns += [np.minimum(np.log2(length + 1) / 2, BINS - 2), np.minimum(words, BINS - 2)]
    own = np.stack(columns, axis=1).astype(np.int64)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    first = np.append(True, owner[1:] != owner[:-1])
    before[first] = BINS - 1
    after[np.append(first[1:], True)] = BINS - 1
    return (np.hstack([own, before, after]) + np.arange(3 * KINDS) * BINS, owner, length)


def sliced_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``line_features`` of many texts, a megabyte at a time: working on all of them at once would
    take many times their size."""
    parts = list(slices([len(t) for t in texts], 1 << 20))
    features, owner, length = zip(*(line_features(texts[part]) for part in parts))
    return (np.concatenate(features),
            np.concatenate([own + part.start for own, part in zip(owner, parts)]),
            np.concatenate(length))


@dataclass
class QualityModel:
    chain: crf.Chain
    slope: float = 1.0
    base: float = 0.0

    def good(self, texts: list[bytes]) -> np.ndarray:
        """Log odds of each text's length-weighted share of good lines, a megabyte at a time."""
        parts = slices([len(t) for t in texts], 1 << 20)
        return np.concatenate([self.good_slice(texts[part]) for part in parts])

    def good_slice(self, texts: list[bytes]) -> np.ndarray:
        features, owner, length = line_features(texts)
        good = self.chain.marginals(features, np.append(True, owner[1:] != owner[:-1]))
        share = np.bincount(owner, good * (length + 1)) / np.bincount(owner, length + 1)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return crf.logistic(self.slope * self.good(texts) + self.base)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit to at most ``sample`` documents of either label (column ``quality``).

    Every line takes its document's label.  Null labels are left out; without labelled
    documents every text scores one half.
    """
    rows = labelled_sample(docs, labels, "quality", sample)
    if not len(rows):
        return QualityModel(crf.fit(np.zeros((0, 1), int), np.zeros(0, bool), np.zeros(0, int),
                                    N_FEATURES))
    texts, known = rows["text"].tolist(), rows["label"].to_numpy().astype(int)
    features, owner, length = sliced_features(texts)
    weight = (length + 1) / np.bincount(owner, length + 1)[owner]
    chain = crf.fit(features, np.append(True, owner[1:] != owner[:-1]), known[owner],
                    N_FEATURES, weight=weight)
    model = QualityModel(chain)
    model.slope, model.base = crf.calibrate(model.good(texts), known)
    return model


def add_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the ``score`` (0 to 1) of every whole text; higher is better.

    A null text scores as an empty one.  Rows and other columns stay as they are.
    """
    return add_from_text(docs, T.StructType([T.StructField("score", T.DoubleType())]),
                         lambda texts: [model.score(texts)])


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from: three quarters, by the id's checksum."""
    return labels.where(remainder("doc_id", 4) != 2)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = read_table(spark, base, "documents")
    model = fit_quality(docs, training_labels(read_table(spark, base, "labels")))
    return add_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
