"""Toxic spans and document scores from a chain over words.

Labels mark whole documents.  Words, or beginnings of words, that toxic documents share and the
others hardly hold become labelled tokens; a linear-chain conditional random field learns to tag them.
Its probabilities add up to the document's score, and give the offending places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clicktide.llm import crf
from clicktide.llm.batches import add_from_text, labelled_sample, remainder
from clicktide.llm.quality import training_labels
from clicktide.llm.words import SIGNS, mix, word_hashes, word_heads
from clicktide.sources.tables import read_table

#: Slots for the words and word beginnings that have a weight of their own.
N_FEATURES = 1 << 18
#: Labelled documents of either label that the model is fitted to.
SAMPLE = 1500
#: Share of the documents with a telling word that are toxic.
PURE = 0.985
#: Documents from this score on count as toxic.
THRESHOLD = 0.3
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def chances(sizes: int, share: float) -> np.ndarray:
    """How likely ``PURE`` of 0, 1, ... ``sizes`` - 1 documents are toxic by chance, if ``share`` of all are."""
    n = np.arange(sizes)
    least, logs = np.ceil(PURE * n).astype(int), np.append(0, np.cumsum(np.log(np.arange(1, sizes))))
    out = np.zeros(sizes)
    for clean in range((n - least).max(initial=0) + 1):
        some = n[least + clean <= n]
        out[some] += np.exp(logs[some] - logs[some - clean] - logs[clean]
                            + (some - clean) * np.log(share)) * (1 - share) ** clean
    return out


def telling_units(units: np.ndarray, owner: np.ndarray, toxic: np.ndarray,
                  support: int = 4, doubt: float = 0.05) -> np.ndarray:
    """Words and word beginnings that mark toxic documents.

    Hardly any other document holds such a unit, and at least ``support`` toxic ones do: so many
    that, among the units found, at most a share of ``doubt`` is expected by chance.
    """
    if not toxic.any():
        return units[:0, 0]
    owner = np.repeat(owner, units.shape[1])
    _, once = np.unique(mix(units.ravel() ^ owner.astype(np.uint64)), return_index=True)
    found, number = np.unique(units.ravel()[once], return_inverse=True)
    total = np.bincount(number, minlength=len(found))
    bad = np.bincount(number, toxic[owner[once]], len(found))
    pure = bad >= PURE * total
    held = np.bincount(total)
    # For every number of documents: units held by as many or more, expected and found.
    expected, seen = (np.cumsum(n[::-1])[::-1] for n in (
        held * chances(len(held), toxic.mean()), np.bincount(total[pure], minlength=len(held))))
    return found[pure & (bad >= support) & (expected <= doubt * seen)[total]]


def units_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every word as hashes of the whole, of its first four and of its first five bytes; with
    its text number, first byte and end."""
    hashes, owner, begin, end = word_hashes(texts, SIGNS)
    heads = [word_heads(texts, SIGNS, owner, begin, end, size) for size in (4, 5)]
    return np.stack([hashes, *heads], axis=1), owner, begin, end


@dataclass
class ToxicityModel:
    chain: crf.Chain
    known: np.ndarray
    slope: float = 1.0
    base: float = 0.0

    def tag(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Probability, text number, first byte and end of every word."""
        units, owner, begin, end = units_of(texts)
        if not len(units):
            return np.zeros(0), owner, begin, end
        return (self.chain.marginals(features_of(units, self.known), first_words(owner)),
                owner, begin, end)

    def document_odds(self, chance: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Log odds that at least one word of each text is toxic."""
        none = np.bincount(owner, np.log1p(-np.clip(chance, 0, 1 - 1e-9)), n)
        none = np.minimum(none, -1e-9)
        return np.log(-np.expm1(none)) - none

    def apply(self, texts: list[bytes]) -> list:
        chance, owner, begin, end = self.tag(texts)
        score = crf.logistic(self.slope * self.document_odds(chance, owner, len(texts))
                             + self.base)
        spans: list[list] = [[] for _ in texts]
        for i in np.flatnonzero(chance >= 0.5):
            before = texts[owner[i]][:begin[i]].decode("utf-8", "replace")
            word = texts[owner[i]][begin[i]:end[i]].decode("utf-8", "replace")
            spans[owner[i]].append({"start": len(before), "end": len(before) + len(word)})
        return [score, spans]


def known_units(units: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """A table of units by their slot; where units share one, the telling one has it."""
    known = np.zeros(N_FEATURES, np.uint64)
    known[slots(units.ravel())] = units.ravel()
    known[slots(telling)] = telling
    return known


def slots(units: np.ndarray) -> np.ndarray:
    return (units >> np.uint64(46)).astype(np.int64)


def features_of(units: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The slot of every known unit, and one more slot for all others."""
    slot = slots(units)
    return np.where(known[slot] == units, slot, N_FEATURES)


def first_words(owner: np.ndarray) -> np.ndarray:
    return np.append(True, owner[1:] != owner[:-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit to at most ``sample`` documents of either label (column ``toxic``).

    Null labels are left out.  Without toxic documents nothing is tagged.
    """
    rows = labelled_sample(docs, labels, "toxic", sample)
    texts, toxic = rows["text"].tolist(), rows["label"].to_numpy().astype(int)
    units, owner, _, _ = units_of(texts or [b""])
    telling = telling_units(units, owner, toxic)
    known = known_units(units, telling)
    tags = np.isin(units, telling).any(axis=1).astype(int)
    chain = crf.fit(features_of(units, known), first_words(owner), tags, N_FEATURES + 1,
                    rounds=40, rate=0.5, decay=1e-7)
    if not tags.any():
        chain.start = -20.0
        chain.transitions[:] = [[0, -20], [0, -20]]
    model = ToxicityModel(chain, known)
    chance, owner, _, _ = model.tag(texts)
    model.slope, model.base = crf.calibrate(
        model.document_odds(chance, owner, len(texts)), toxic)
    return model


def add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the ``score`` of every whole text and its toxic ``spans`` in characters.

    A null or empty text has no words, hence the lowest score and no spans.
    """
    return add_from_text(docs, T.StructType([T.StructField("score", T.DoubleType()),
                                             T.StructField("spans", SPANS)]), model.apply)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, and the places that led to it."""
    docs = read_table(spark, base, "documents")
    model = fit_toxicity(docs, training_labels(read_table(spark, base, "labels")))
    return add_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
