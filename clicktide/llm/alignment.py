"""Which tokens of two tokenizers cover the same bytes of a text.

Both vocabularies spell the same bytes, so the places where tokens of both end cut a text into
groups.  Most groups hold one token of each: there, both lists of ends agree at the current shift
of their indexes, and ever longer runs are compared at once.  Only where they differ does a walk
over single tokens find the next common end, and with it a new shift.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktide.llm.bpe import Codec, read_vocabulary
from clicktide.llm.components import stored
from clicktide.llm.pieces import SPACE, TOGETHER, PieceCodec, read_model
from clicktide.llm.words import slices
from clicktide.sources.tables import read_table

#: Bytes of text whose links are looked up together.
BLOCK = 1 << 25
ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups string, pairs binary, times binary")


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links between tokens that end at the bytes ``a`` and ``b``, two rising arrays with the same
    last number: indexes of either side, and whether a group ends with the link."""
    size = a.itemsize
    total, i, shift = size * len(a), 0, 0
    # Runs are compared as memory, by places of bytes; single ends as numbers.
    a_run, b_run, a_end, b_end = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    runs, left, right, last = [], [], [], []
    while i < total:
        begin, step = i, 4 * size
        while a_run[i:i + step] == b_run[i + shift:i + shift + step] and i < total:
            i += step
            step *= 2
        while step > size:
            step //= 2
            if a_run[i:i + step] == b_run[i + shift:i + shift + step]:
                i += step
        if i >= total:
            runs.append((begin, total, shift))
            break
        runs.append((begin, i, shift))
        i, j = i // size, (i + shift) // size
        x, y = a_end[i], b_end[j]
        left.append(i)
        right.append(j)
        while x != y:
            if x < y:
                i += 1
                x = a_end[i]
            else:
                j += 1
                y = b_end[j]
            left.append(i)
            right.append(j)
        last.append(len(left) - 1)
        i, shift = (i + 1) * size, (j - i) * size
    begin, end, shifts = np.array(runs, np.int64).reshape(-1, 3).T // size
    length = end - begin
    alone = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
    ends = np.ones(len(alone) + len(left), bool)
    ends[len(alone):] = False
    ends[len(alone) + np.array(last, np.int64)] = True
    return (np.append(alone, np.array(left, np.int64)),
            np.append(alone + np.repeat(shifts, length), np.array(right, np.int64)), ends)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers by the place of their bytes, so that the high, empty ones compress away."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


class Aligner:
    """Encodes texts by two vocabularies, A and B, and aligns the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        known = json.loads(vocabulary)
        # Strings of special tokens are plain text here.
        for token in known.pop("added_tokens"):
            known["model"]["vocab"].pop(token["content"], None)
        self.a = Codec(json.dumps(known | {"added_tokens": []}))
        self.b = PieceCodec(model)
        self.sizes = [np.array([len(t) for t in codec.bytes]) for codec in (self.a, self.b)]
        self.names = [f"{i}{sign}" for codec, signs in ((self.a, ",|"), (self.b, ",;"))
                      for i in range(len(codec.bytes)) for sign in signs]

    def align(self, texts: list[str]) -> list[list]:
        """For every text the numbers of A's and B's tokens, of groups and of links, the groups
        as text, and the different linked pairs of ids (A's id times B's size plus B's id) with
        the number of their links, both packed."""
        # B writes spaces as a sign; a text that holds this sign itself comes back changed.
        texts = ["" if SPACE in t else t for t in texts]
        tokens = [[self.a.encode(" " + t) if t else b"" for t in texts],
                  self.b.encode(texts, marks=False)]
        a, b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in tokens)
        bounds = [np.cumsum([0] + [len(t) // 4 for t in side]) for side in tokens]
        left, right, ends = align(*(np.cumsum(size[ids])
                                    for size, ids in zip(self.sizes, (a, b))))
        closes = [np.zeros(len(ids), np.int64) for ids in (a, b)]
        closes[0][left[ends]] = closes[1][right[ends]] = 1
        groups = np.append(0, np.cumsum(closes[0]))[bounds[0]]
        written = self._written(a, b, closes)
        cuts = (bounds[0] + bounds[1]).tolist()
        texts_of = np.searchsorted(bounds[0], left, side="right") - 1
        span = len(self.a.bytes) * len(self.b.bytes)
        pairs, times = np.unique(texts_of * span + a[left] * len(self.b.bytes) + b[right],
                                 return_counts=True)
        parts = np.searchsorted(pairs, np.arange(len(texts) + 1) * span).tolist()
        pairs %= span
        return [np.diff(bounds[0]), np.diff(bounds[1]), np.diff(groups),
                np.bincount(texts_of, minlength=len(texts)),
                ["".join(map(self.names.__getitem__, written[i:j]))[:-1]
                 for i, j in zip(cuts, cuts[1:])],
                [packed(np.diff(pairs[i:j], prepend=0)) for i, j in zip(parts, parts[1:])],
                [packed(times[i:j]) for i, j in zip(parts, parts[1:])]]

    def _written(self, a: np.ndarray, b: np.ndarray, closes: list[np.ndarray]) -> list[int]:
        """Places in ``names`` of all tokens, group by group, A's before B's."""
        group = [np.cumsum(c) - c for c in closes]
        before = [np.append(0, np.flatnonzero(c) + 1) for c in closes]
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + before[1][group[0]]] = 2 * a + closes[0]
        out[np.arange(len(b)) + before[0][group[1] + 1]] = 2 * (b + len(self.a.bytes)) + closes[1]
        return out.tolist()


@lru_cache(maxsize=2)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def align_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Aligned tokens of every whole text, by a byte-level BPE vocabulary (A) and a SentencePiece
    model (B); A reads a space before the text, as B adds one.

    Returns one row per row of ``docs``: ``doc_id``, the numbers ``n_a``, ``n_b``, ``n_groups``
    and ``n_links`` of tokens, groups and pairs of tokens that share bytes, ``groups`` such as
    ``5,7|9;8|3,4``, and what ``rate_links`` needs.  Null or empty texts, and those that B doesn't
    give back as they were, have no tokens.
    """
    def run(batches):
        task, block, size = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in slices([len(t) for t in texts], TOGETHER):
                found = aligner(vocabulary, model).align(texts[part])
                size += sum(map(len, texts[part]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task + block] * len(found[0]), pa.int64()),
                     batch.column("doc_id")[part.start:part.stop],
                     *(pa.array(v, pa.int64()) for v in found[:4]), pa.array(found[4], pa.string()),
                     *(pa.array(v, pa.binary()) for v in found[5:])],
                    [field.split()[0] for field in ALIGNED.split(", ")])
                if size > BLOCK:
                    block, size = block + 1, 0

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def _numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All packed numbers of a column, and where each row's begin and end."""
    rows = [unpacked(row) for row in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.cumsum([0] + [len(r) for r in rows])


def _pairs(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    steps, bounds = _numbers(column)
    total = np.append(0, np.cumsum(steps))
    return total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds)), bounds


def rate_links(aligned: DataFrame, ids_b: int) -> DataFrame:
    """How common the links of each document are among all of them.

    ``aligned`` comes from ``align_documents`` and has been written, so that its blocks stay as
    they are; ``ids_b`` is the number of B's ids.  A pair of ids counts the documents in which it
    is linked.  Instead of ``pairs`` and ``times`` the result has ``n_best``, the document's links
    whose pair counts most among those with the same id of A, and ``count_sum``, the counts of all
    its links added up.

    Documents of a block share one list of pairs, so that what is grouped and joined are pairs by
    block, not links.
    """
    def held(batches):
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            pairs, bounds = _pairs(batch.column("pairs"))
            blocks = np.repeat(blocks, np.diff(bounds))
            for block in np.unique(blocks):
                found, documents = np.unique(pairs[blocks == block], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), block)), pa.array(found), pa.array(documents)],
                    ["block", "pair", "documents"])

    by_block = stored(aligned.select("block", "pairs").mapInArrow(
        held, "block long, pair long, documents long").groupBy("block", "pair").agg(
        F.sum("documents").alias("documents")), "linked-pairs")
    counts = by_block.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn(
        "a", F.floor(F.col("pair") / ids_b))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = by_block.select("block", "pair").join(
        counts.join(highest, "a").select(
            "pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair")
    names = [c for c in aligned.columns if c not in ("block", "pairs", "times")]

    def rate(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        known = pairs.column("pair").to_numpy()
        order = np.argsort(known)
        count, best = (pairs.column(c).to_numpy()[order] for c in ("count", "best"))
        linked, bounds = _pairs(documents.column("pairs"))
        times, _ = _numbers(documents.column("times"))
        place = np.searchsorted(known[order], linked)
        sums = [np.diff(np.append(0, np.cumsum(times * v[place]))[bounds]) for v in (best, count)]
        return documents.select(names).append_column(
            "n_best", pa.array(sums[0], pa.int64())).append_column(
            "count_sum", pa.array(sums[1], pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema
                       if f.name in names)
    return aligned.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(
        rate, f"{fields}, n_best long, count_sum long")


def token_alignment(spark: SparkSession, base: str, vocabulary_path: str | None = None,
                    model_path: str | None = None) -> DataFrame:
    """Every document's alignment between both tokenizers, with a digest of its groups."""
    vocabulary, model = read_vocabulary(vocabulary_path), read_model(model_path)
    aligned = align_documents(read_table(spark, base, "documents"), vocabulary, model)
    digests = aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(
        F.sha2("groups", 256))).drop("groups")
    return rate_links(stored(digests, "aligned"), len(aligner(vocabulary, model).b.bytes)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
