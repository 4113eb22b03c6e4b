"""SentencePiece encoding and decoding of whole texts by merge rounds over many words at once.

Texts are cut where no piece of the model can reach across.  Words that a worker hasn't seen yet
are merged together as one flat array of symbols: every round finds the best pair of each word,
merges it wherever it stands, from the left, and packs the array, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from sentencepiece import sentencepiece_model_pb2

from clicktide.llm.batches import add_from_text
from clicktide.llm.words import slices
from clicktide.sources.tables import read_table

#: How pieces write a space.
SPACE = "▁"
#: Words whose tokens a worker remembers.
REMEMBERED = 1 << 18
#: Characters of text whose new words are merged together.
TOGETHER = 1 << 20
#: The rank of two symbols that make no piece.
NEVER = np.iinfo(np.int32).max
CHARACTERS = 0x110000

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
              "rb") as file:
        return file.read()


class Merges:
    """Which symbols merge into which, and in what order.

    A symbol is a piece's number, or ``size`` plus the code point of a character that is no
    piece.  Pieces with a higher score merge first; of equal ones, the leftmost.
    """

    def __init__(self, scores: dict[str, tuple[int, float]], size: int):
        self.size = size
        self.span = size + CHARACTERS
        self.symbols = np.arange(size, self.span)
        for piece, (number, _) in scores.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = number
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        levels = {s: i for i, s in enumerate(sorted({s for _, s in scores.values()},
                                                    reverse=True))}
        self.ranks = np.full(size + 1, NEVER, np.int32)
        pairs, neighbours = {}, set()
        for piece, (number, score) in scores.items():
            self.ranks[number] = levels[score]
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut], scores), self._symbol(piece[cut:], scores)
                if left is not None and right is not None:
                    pairs[left * self.span + right] = number
        # Both end with a key that is larger than any.
        self.pairs = np.array([*sorted(pairs), self.span ** 2], np.int64)
        self.results = np.array([*map(pairs.get, sorted(pairs)), size])
        self.neighbours = np.array([*sorted(
            self._symbol(a, scores) * self.span + self._symbol(b, scores)
            for a, b in neighbours), self.span ** 2], np.int64)

    def _symbol(self, text: str, scores: dict) -> int | None:
        if len(text) == 1:
            return int(self.symbols[ord(text)])
        return scores[text][0] if text in scores else None

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make, or ``size`` if they make none."""
        keys = left * self.span + right
        place = np.searchsorted(self.pairs, keys)
        return self.results[np.where(self.pairs[place] == keys, place, -1)]

    def apply(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after merging, in order, and their number for each word."""
        start = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # Two characters that stand side by side in no piece are never merged across.
        keys = start[:-1] * self.span + start[1:]
        near = self.neighbours[np.searchsorted(self.neighbours, keys)] == keys
        part = np.concatenate([[0], np.cumsum((owner[1:] != owner[:-1]) | ~near)])
        done = []
        symbol, group = start, part
        piece = np.append(self.joined(symbol[:-1], symbol[1:]), self.size)
        piece[:-1][group[1:] != group[:-1]] = self.size
        again = np.zeros(part[-1] + 1, bool)
        while len(symbol):
            rank = self.ranks[piece]
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, first),
                              np.diff(np.append(first, len(symbol))))
            live = least < NEVER
            done.append((group[~live], symbol[~live]))
            if not live.all():
                symbol, group, piece, rank, least = (
                    v[live] for v in (symbol, group, piece, rank, least))
            # Of pairs that share a symbol, every second one from the left is merged.
            hits = np.flatnonzero(rank == least)
            fresh = np.concatenate([[True], np.diff(hits) > 1])[:len(hits)]
            turn = np.arange(len(hits))
            hits = hits[(turn - np.maximum.accumulate(np.where(fresh, turn, 0))) % 2 == 0]
            # A merge that allows one of the same or a better rank has an order of its own, be it
            # with the next symbol as it will be or, where that is merged too, as it was.
            twins = hits[:-1][np.diff(hits) == 2]
            twins = twins[group[twins] == group[twins + 2]]
            early = twins[self.ranks[self.joined(piece[twins], symbol[twins + 2])] <= least[twins]]
            again[group[early]] = True
            symbol[hits] = piece[hits]
            stays = np.ones(len(symbol), bool)
            stays[hits + 1] = False
            now = hits - np.arange(len(hits))
            symbol, group, piece, least = (v[stays] for v in (symbol, group, piece, least))
            changed = np.zeros(len(symbol) + 1, bool)
            changed[now] = changed[now - 1] = True
            new = np.flatnonzero(changed[:-1])
            after = np.minimum(new + 1, len(symbol) - 1)
            piece[new] = np.where((group[after] == group[new]) & (after > new),
                                  self.joined(symbol[new], symbol[after]), self.size)
            late = new[self.ranks[piece[new]] <= least[new]]
            if len(early) or len(late):
                again[group[late]] = True
                stays = ~again[group]
                symbol, group, piece = symbol[stays], group[stays], piece[stays]
        group, symbol = (np.concatenate(v) for v in zip(*done))
        if again.any():
            bounds = np.searchsorted(part, np.arange(part[-1] + 2))
            for number in np.flatnonzero(again):
                merged = self.one_by_one(start[bounds[number]:bounds[number + 1]].tolist())
                symbol = np.append(symbol, merged)
                group = np.append(group, np.full(len(merged), number))
        order = np.argsort(group, kind="stable")
        heads = owner[np.searchsorted(part, group[order])]
        return symbol[order], np.bincount(heads, minlength=len(words))

    def one_by_one(self, symbols: list[int]) -> list[int]:
        """Merge the best pair, of equal ones the leftmost, until none is left."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]

        def pairs(places):
            places = [i for i in places if i >= 0 and after[i] >= 0]
            left = np.array([symbols[i] for i in places], np.int64)
            right = np.array([symbols[after[i]] for i in places], np.int64)
            made = self.joined(left, right)
            return [(r, i, a, b, m) for r, i, a, b, m in zip(
                self.ranks[made].tolist(), places, left.tolist(), right.tolist(), made.tolist())
                if r < NEVER]

        queue = pairs(range(len(symbols)))
        heapify(queue)
        while queue:
            _, i, left, right, made = heappop(queue)
            j = after[i]
            if j < 0 or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = made, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for pair in pairs((before[i], i)):
                heappush(queue, pair)
        return [s for s in symbols if s >= 0]


class PieceCodec:
    """Encodes texts to the ids of a SentencePiece BPE model with byte fallback, and back."""

    def __init__(self, model: bytes):
        known = sentencepiece_model_pb2.ModelProto()
        known.ParseFromString(model)
        kinds = known.SentencePiece
        rules = known.normalizer_spec
        if (known.trainer_spec.model_type != known.trainer_spec.BPE
                or not known.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in known.pieces)):
            raise ValueError("only BPE models with byte fallback that keep texts as they are")
        scores = {p.piece: (i, p.score) for i, p in enumerate(known.pieces)
                  if p.type == kinds.NORMAL}
        self.merges = Merges(scores, len(known.pieces))
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (
            known.trainer_spec.bos_id, known.trainer_spec.eos_id))
        #: What each id stands for, in UTF-8.
        self.bytes = [b""] * len(known.pieces)
        self.single = np.zeros(256, np.int64)
        for i, piece in enumerate(known.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.bytes[i], self.single[value] = bytes([value]), i
            elif piece.type == kinds.NORMAL:
                self.bytes[i] = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.UNKNOWN:
                self.bytes[i] = known.trainer_spec.unk_surface.encode()
        self.opening = {i for p, (i, _) in scores.items() if p.startswith(SPACE)}
        self.control = {i for i, p in enumerate(known.pieces) if p.type == kinds.CONTROL}
        longer = [p for p in scores if len(p) > 1]
        joining = "".join(map(re.escape, sorted(set("".join(longer)) - {SPACE})))
        within = any(SPACE in p.lstrip(SPACE) for p in longer)
        self.words = re.compile(f"[ {joining}]+|[^ {joining}]" if within else
                                f" *[{joining}]+| +|[^ {joining}]")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], marks: bool = True) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; with ``marks``, between the begin
        and the end id."""
        begin, end = (self.begin, self.end) if marks else (b"", b"")
        out = []
        for part in slices([len(t) for t in texts], TOGETHER):
            cut = [self.words.findall(" " + t.replace(SPACE, " ")) if t else []
                   for t in texts[part]]
            words = set().union(*cut)
            new = words.difference(self.known)
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {w: self.known[w] for w in words.difference(new)}
            if new:
                self._learn(list(new))
            out += [begin + b"".join(map(self.known.__getitem__, words)) + end for words in cut]
        return out

    def _learn(self, words: list[str]) -> None:
        symbols, counts = self.merges.apply(words)
        other = symbols >= self.merges.size
        points = symbols[other] - self.merges.size
        sizes = np.ones(len(symbols), np.int64)
        sizes[other] += (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(other, sizes)] = self.single[np.frombuffer(
            points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)] * 4
        tokens = ids.astype("<u4").tobytes()
        self.known.update(zip(words, map(tokens.__getitem__, map(
            slice, [0, *ends[:-1].tolist()], ends.tolist()))))

    def decode(self, tokens: bytes) -> str:
        """The text of ids that ``encode`` gave, without the space that it puts first; each byte
        that is no UTF-8 becomes a replacement character."""
        ids = np.frombuffer(tokens, "<u4").tolist()
        text = b"".join(map(self.bytes.__getitem__, ids))
        first = next((i for i in ids if i not in self.control), None)
        return text[first in self.opening:].decode("utf-8", "each-byte")


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def add_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``tokens``: the ids of each whole text as little-endian 32-bit integers.

    They stand between the begin and the end id, which are all that a null or empty text has.
    The strings of such ids within a text are plain text.
    """
    return add_from_text(
        docs, T.StructType([T.StructField("tokens", T.BinaryType())]),
        lambda texts: [piece_codec(model).encode([t.decode() for t in texts])])


def decode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``tokens`` replaced by the text they stand for, in ``decoded``.

    Null tokens give an empty text.
    """
    kept = docs.drop("decoded", "tokens")
    names = kept.columns

    def run(batches):
        for batch in batches:
            sizes = pc.binary_length(batch.column("tokens")).fill_null(0).to_pylist()
            for part in slices(sizes):
                rows = batch.slice(part.start, part.stop - part.start)
                texts = [piece_codec(model).decode(t.as_py() or b"") for t in rows.column("tokens")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(name) for name in names] + [pa.array(texts, pa.string())],
                    names + ["decoded"])

    return docs.mapInArrow(run, T.StructType(
        kept.schema.fields + [T.StructField("decoded", T.StringType())]))


def piece_digests(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's pieces, and digest of the text decoded from them."""
    model = read_model(model_path)
    encoded = add_pieces(read_table(spark, base, "documents").select("doc_id", "text"), model)
    digests = encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return decode_pieces(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
