"""Remove passages that earlier documents already hold, found by sorting suffixes.

Every 50-byte string is filed under the one of its 16-byte beginnings with the smallest hash, its
anchor; equal strings have equal anchors.  Documents are packed into runs.  Each run first sends
its anchors' hashes, and learns which ones other runs hold too.  Only the suffixes at those are
sorted, front-coded and exchanged.  Each task merges the sorted suffixes of many runs with a
loser tree that remembers the prefixes its strings are known to share, and never compares those
again; suffixes of one anchor come out together, and their strings are then compared exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clicktide.llm.components import stored
from clicktide.llm.words import mix, slices, utf8
from clicktide.sources.tables import read_table

#: Bytes of a string that counts as repeated, and of an anchor.
LENGTH, ANCHOR = 50, 16
BEGINNINGS = LENGTH - ANCHOR + 1
PLACE_BITS = np.uint64((1 << 31) - 1)
HASH_BITS = 40
RESULT = T.StructType([
    T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


def pack(*arrays) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(pickle.dumps(arrays))


def unpack(data: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))


def pack_runs(docs: DataFrame) -> DataFrame:
    """Documents in runs of a few megabytes: ``run`` and ``packed``, all their columns."""
    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = [len(t) for t in utf8(batch.column("text").to_pylist())]
            for part in slices(sizes):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd")
                rows = batch.slice(part.start, part.stop - part.start)
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                yield pa.RecordBatch.from_pydict({"run": [number],
                                                  "packed": [sink.getvalue().to_pybytes()]})
                number += 1

    return docs.mapInArrow(run, "run long, packed binary")


def open_run(packed: bytes) -> tuple[pa.RecordBatch, list[bytes]]:
    batch = next(iter(pa.ipc.open_stream(packed)))
    return batch, utf8(batch.column("text").to_pylist())


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Stretches of 50-byte strings with one anchor: their text, the first and last string's
    place, the anchor's place and its hash.  Places count over all texts joined together."""
    joined = b"".join(texts) + bytes(LENGTH + 8)
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix(eights[:-8] ^ mix(eights[8:]))
    low = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= BEGINNINGS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - BEGINNINGS + width], low[BEGINNINGS - width:])
    ends = np.cumsum([len(t) for t in texts])
    counts = np.maximum(np.array([len(t) for t in texts]) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(counts.sum()) + np.repeat(
        ends - [len(t) for t in texts] - np.cumsum(counts) + counts, counts)
    anchor = (low[place] & PLACE_BITS).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(new[1:], len(place))[:len(new)] - 1
    return text[new], place[new], place[last], anchor[new], hashes[anchor[new]]


def short(hashes: np.ndarray) -> np.ndarray:
    """Hashes that are even again after the smallest were chosen, in ``HASH_BITS`` bits."""
    return mix(hashes ^ np.uint64(0x5BD1E995)) >> np.uint64(64 - HASH_BITS)


def share_of(hashes: np.ndarray, shares: int) -> np.ndarray:
    return (hashes * np.uint64(shares)) >> np.uint64(HASH_BITS)


def held_again(own: list[np.ndarray]) -> list[np.ndarray]:
    """For lists of distinct hashes: which ones another list holds too.  All lists are sorted once."""
    _, number, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    return np.split((count > 1)[number], np.cumsum([len(hashes) for hashes in own])[:-1])


def find_shared(runs: DataFrame, shares: int) -> DataFrame:
    """For each ``run``, ``bits``: which of its ordered anchor hashes another run has too."""
    def send(batches):
        for batch in batches:
            for run, packed in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.unique(short(anchors(open_run(packed)[1])[-1]))
                bounds = np.searchsorted(share_of(own, shares), np.arange(shares + 1))
                parts = [own[a:b] for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_pydict({
                    "share": pa.array(range(shares), pa.int32()), "run": [run] * shares,
                    "hashes": [pack(p[:1], np.diff(p).astype("<u8")) for p in parts]})

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        own = [np.cumsum(np.concatenate(unpack(data)), dtype=np.uint64) for data in frame["hashes"]]
        bits = [np.packbits(again).tobytes() for again in held_again(own)]
        return pd.DataFrame({"run": frame["run"], "share": frame["share"], "bits": bits})

    return runs.mapInArrow(send, "share int, run long, hashes binary").groupBy("share").applyInPandas(
        answer, "run long, share int, bits binary").groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("share", "bits"))).alias("bits"))


def sorted_suffixes(batch: pa.RecordBatch, texts: list[bytes], bits: list[dict],
                    shares: int) -> tuple[np.ndarray, dict[int, bytes]]:
    """Spans that are repeated within the run, and for each share its front-coded suffixes.

    Of equal stretches only those of the smallest document leave the run.
    """
    text, first, last, anchor, hashes = anchors(texts)
    ids = np.array(batch.column("doc_id").to_pylist(), np.int64)[text]
    own, number = np.unique(short(hashes), return_inverse=True)
    counts = np.bincount(share_of(own, shares).astype(np.int64), minlength=shares)
    shared = np.concatenate([np.unpackbits(np.frombuffer(b["bits"], np.uint8), count=n)
                             for b, n in zip(bits, counts)]).astype(bool)
    low, high = np.full(len(own), 1 << 62), np.full(len(own), -(1 << 62))
    np.minimum.at(low, number, ids)
    np.maximum.at(high, number, ids)
    kept = (shared | (low < high))[number]
    ids, first, last, anchor, hashes = (x[kept] for x in (ids, first, last, anchor, hashes))
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8)

    def cut(begin: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
        columns = np.arange(width)
        out = data[begin[:, None] + columns]
        out[columns >= (end - begin)[:, None]] = 0
        return out

    before, after = cut(first, anchor, 40), cut(anchor, last + LENGTH, 56)
    whole = (anchor - first).astype(np.uint64) * np.uint64(64) + (last - first).astype(np.uint64)
    for part in (before, after):
        for column in np.ascontiguousarray(part).view("<u8").T:
            whole = mix(whole ^ column) + np.uint64(1)
    order = np.lexsort([ids, whole])
    same = np.append(False, whole[order][1:] == whole[order][:-1])[:len(order)]
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    again = ids[order] > ids[order][leader]
    local = np.stack([first[order[again]], last[order[again]] + LENGTH], axis=1)
    rest = order[~again]
    after = np.ascontiguousarray(after[rest][:, :LENGTH])
    rest, after = (x[np.argsort(after.view(f"S{LENGTH}").ravel(), kind="stable")]
                   for x in (rest, after))
    share, out = share_of(short(hashes[rest]), shares), {}
    dealt = np.argsort(share, kind="stable")
    numbers, starts = np.unique(share[dealt], return_index=True)
    for number, mine in zip(numbers.tolist(), np.split(dealt, starts[1:])):
        rows, members = after[mine], rest[mine]
        common = common_prefixes(rows)
        tails = rows[np.arange(LENGTH) >= common[:, None]].tobytes()
        sizes = np.stack([anchor[members] - first[members], last[members] - first[members]])
        lefts = before[members][np.arange(40) < sizes[0][:, None]].tobytes()
        out[number] = pack(common.astype(np.uint8), tails, sizes.astype(np.uint8), lefts,
                           ids[members], first[members].astype(np.uint32))
    return local, out


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the one before it."""
    differ = np.ones((len(rows), LENGTH + 1), bool)
    differ[1:, :LENGTH] = rows[1:] != rows[:-1]
    differ[:1, 1:] = True
    return differ.argmax(axis=1)


class Suffixes:
    """A run's sorted suffixes of one share, decoded, less those whose anchor no other has."""

    def __init__(self, run: int, data: bytes):
        common, tails, sizes, lefts, self.ids, self.first = unpack(data)
        self.run, self.sizes = run, sizes.astype(np.int64)
        rows = np.zeros((len(common), LENGTH), np.uint8)
        columns = np.arange(LENGTH)
        rows[columns >= common[:, None]] = np.frombuffer(tails, np.uint8)
        number = np.arange(len(common))
        for column in columns:
            rows[:, column] = rows[np.maximum.accumulate(np.where(common <= column, number, 0)), column]
        self.rows, self.lefts = rows, lefts
        self.left_ends = np.cumsum(self.sizes[0])
        self.anchors = mix(rows[:, :8].copy().view("<u8").ravel()
                           ^ mix(rows[:, 8:16].copy().view("<u8").ravel()))

    def keep(self, chosen: np.ndarray) -> None:
        rows = self.rows[chosen]
        data = rows.tobytes()
        self.keys = [data[i:i + LENGTH] for i in range(0, len(data), LENGTH)]
        self.common = common_prefixes(rows).tolist()
        ends, sizes = self.left_ends[chosen].tolist(), self.sizes[:, chosen].T.tolist()
        self.members = [
            (doc, self.run, first, self.lefts[end - left:end] + key[:more + LENGTH - left])
            for doc, first, end, (left, more), key in zip(
                self.ids[chosen].tolist(), self.first[chosen].tolist(), ends, sizes, self.keys)]


def merge(runs: list[Suffixes]) -> Iterator[tuple[int, tuple]]:
    """Members of all runs in the order of their keys, each with the length of the prefix that
    its key shares with the one before.

    Each node of the tree keeps the loser of its match and the prefix it shares with the
    winner.  Of two keys that share prefixes with the last one out, the longer prefix wins
    unseen; with equal ones, they are compared from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    keys = [run.keys for run in runs] + [[]] * (size - len(runs))
    place, known = [0] * size, [0 if k else -1 for k in keys]

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = known[a]
        if same < 0:
            return a, b
        x, y = keys[a][place[a]], keys[b][place[b]]
        if x[same:] == y[same:]:
            known[b] = LENGTH
            return a, b
        while x[same] == y[same]:
            same += 1
        if x[same] > y[same]:
            a, b = b, a
        known[b] = same
        return a, b

    losers, level = [0] * size, list(range(size))
    while len(level) > 1:
        matches = [play(*level[i:i + 2]) for i in range(0, len(level), 2)]
        losers[len(matches):2 * len(matches)] = [loser for _, loser in matches]
        level = [winner for winner, _ in matches]
    winner = level[0]
    while known[winner] >= 0:
        run = runs[winner]
        yield known[winner], run.members[place[winner]]
        place[winner] += 1
        known[winner] = run.common[place[winner]] if place[winner] < len(run.keys) else -1
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_spans(members: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """Run, begin and end of what smaller documents hold too, among stretches of one anchor."""
    members.sort(key=lambda m: m[0])
    if members[0][0] == members[-1][0]:
        return
    whole: dict[bytes, int] = {}
    strings: dict[bytes, int] = {}
    for doc, run, first, stretch in members:
        if whole.setdefault(stretch, doc) < doc:
            yield run, first, first + len(stretch)
            continue
        hits = [i for i in range(len(stretch) - LENGTH + 1)
                if strings.setdefault(stretch[i:i + LENGTH], doc) < doc]
        for _, group in groupby(enumerate(hits), lambda pair: pair[1] - pair[0]):
            places = [place for _, place in group]
            yield run, first + places[0], first + places[-1] + LENGTH


def find_spans(runs: DataFrame, shared: DataFrame, shares: int) -> DataFrame:
    """For each ``run``, lists of the byte ``spans`` that smaller documents hold too."""
    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                local, sorted_ = sorted_suffixes(*open_run(row["packed"]), row["bits"], shares)
                rows = [(row["run"] % shares, True, pack(local)), *(
                    (share, False, data) for share, data in sorted_.items())]
                share, final, data = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "share": pa.array(share, pa.int32()), "run": [row["run"]] * len(rows),
                    "final": final, "data": data})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        done = frame[frame["final"]]
        runs = [Suffixes(run, data) for run, data in zip(
            *(frame.loc[~frame["final"], c] for c in ("run", "data")))]
        spans: dict[int, list] = {}
        if runs:
            ids = np.concatenate([run.ids for run in runs])
            _, number = np.unique(np.concatenate([run.anchors for run in runs]), return_inverse=True)
            low, high = np.full(len(ids), 1 << 62), np.full(len(ids), -(1 << 62))
            np.minimum.at(low, number, ids)
            np.maximum.at(high, number, ids)
            chosen = np.split((low < high)[number], np.cumsum([len(run.ids) for run in runs])[:-1])
            for run, own in zip(runs, chosen):
                run.keep(np.flatnonzero(own))
            members: list[tuple] = []
            for common, member in chain(merge(runs), [(0, None)]):
                if common < ANCHOR and members:
                    for run, begin, end in repeated_spans(members):
                        spans.setdefault(run, []).append((begin, end))
                    members = []
                members.append(member)
        return pd.DataFrame({"run": [*done["run"], *spans],
                             "spans": [*done["data"], *(pack(np.array(s)) for s in spans.values())]})

    return runs.join(shared, "run").mapInArrow(
        send, "share int, run long, final boolean, data binary").groupBy("share").applyInPandas(
        compare, "run long, spans binary").groupBy("run").agg(F.collect_list("spans").alias("spans"))


def cut_spans(texts: list[bytes], spans: list[bytes]) -> list[tuple]:
    """Bytes, removed bytes, removed runs and what is left of every text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    for packed in spans:
        part = unpack(packed)[0].astype(np.int64).reshape(-1, 2)
        np.add.at(change, part[:, 0], 1)
        np.add.at(change, part[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    out, begin = [], 0
    for text in texts:
        own = gone[begin:begin + len(text)]
        runs = int((own & ~np.append(False, own[:-1])).sum()) if len(own) else 0
        out.append((len(text), int(own.sum()), runs,
                    data[begin:begin + len(text)][~own].tobytes() if runs else text))
        begin += len(text)
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with what is left of each text when repeated passages are cut out.

    A byte goes if a 50-byte string that covers it also starts in a document with a smaller
    ``doc_id``, judged on the texts as they came.  Adds ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept`` (bytes, which may begin or end within a character); columns of these names are
    replaced.  A null text is empty.  Rows that share an id don't shorten each other.
    """
    docs = docs.drop(*RESULT.names)
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = docs.columns + RESULT.names
    runs = stored(pack_runs(docs), "runs")
    spans = find_spans(runs, find_shared(runs, shares), shares)

    def finish(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows, texts = open_run(row["packed"])
                columns = zip(*cut_spans(texts, row["spans"] or []))
                yield pa.RecordBatch.from_arrays(
                    rows.columns + [pa.array(c, t) for c, t in zip(
                        columns, [pa.int64()] * 3 + [pa.binary()])], names)

    return runs.join(spans, "run", "left").select("packed", "spans").mapInArrow(
        finish, T.StructType(docs.schema.fields + RESULT.fields))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every stored document earlier documents already hold."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
