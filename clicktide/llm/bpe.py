"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut at spaces, where the vocabulary's split rule always cuts, and pieces that come
again are looked up.  A long piece that the rule doesn't split is encoded as a tree: its parts
in parallel, then joined two by two.  Around each join a growing window is encoded anew until
its outer tokens are those that both sides already have; the tokens are then exactly those of
the whole piece.
"""

from __future__ import annotations

import json
import os
import re
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clicktide.llm.batches import add_from_text
from clicktide.sources.tables import read_table

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes of an unsplit piece that are encoded at once.
LEAF = 1024
#: Pieces whose tokens a worker remembers.
REMEMBERED = 1 << 18
#: White space that spaces alone don't cut as the split rule does.
RUNS = re.compile(r"\s\s\s|\s\s\Z")


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a byte-level BPE vocabulary; by default byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies: itself if it is
    printable and not blank, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes texts to token ids and back."""

    def __init__(self, vocabulary: str, leaf: int = LEAF):
        known = json.loads(vocabulary)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): number
                 for token, number in known["model"]["vocab"].items()
                 if token not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in known["model"]["merges"]]
        order = [known["model"]["vocab"][a + b] for a, b in merges]
        if order != sorted(order):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={})
        self.bytes = [b""] * (1 + max([*ranks.values(), *self.special.values()]))
        for token, number in [*ranks.items(), *((k.encode(), v) for k, v in
                                                self.special.items())]:
            self.bytes[number] = token
        self.between = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.leaf = leaf
        self.known = _Pieces(self)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        out, start = [], 0
        for found in self.between.finditer(text):
            out += [self._plain(text[start:found.start()]),
                    np.array([self.special[found[0]]], "<u4").tobytes()]
            start = found.end()
        return b"".join(out) + self._plain(text[start:]) if out else self._plain(text)

    def _plain(self, text: str) -> bytes:
        if RUNS.search(text):
            return self.piece(text)
        first, *rest = text.split(" ")
        return self.piece(first) + b"".join(map(self.known.__getitem__, rest))

    def piece(self, text: str) -> bytes:
        if len(text) <= self.leaf:
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        ids: list[int] = []
        for part in regex.findall(SPLIT, text):
            ids += self.tree(part.encode("utf-8", "replace"))
        return np.array(ids, "<u4").tobytes()

    def tree(self, piece: bytes) -> list[int]:
        """Tokens of a piece that the split rule leaves whole."""
        one = self.encoding._encode_single_piece
        if len(piece) <= self.leaf:
            return one(piece)
        with ThreadPoolExecutor(2) as threads:
            parts = list(threads.map(one, (piece[i:i + self.leaf]
                                           for i in range(0, len(piece), self.leaf))))
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int] | None = None) -> list[int]:
        if right is None:
            return left
        size = 4
        while True:
            ends, begins = left[-size:], right[:size]
            window = self.encoding._encode_single_piece(
                b"".join(self.bytes[i] for i in ends + begins))
            if ((len(left) <= size or window[0] == ends[0])
                    and (len(right) <= size or window[-1] == begins[-1])):
                return left[:-size] + window + right[size:]
            size *= 2

    def decode(self, tokens: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(tokens, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


class _Pieces(dict):
    """Tokens of pieces that follow a space."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self.codec.piece(" " + piece)
        if len(piece) < 64:
            self[piece] = tokens
        return tokens


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def add_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``tokens``: each whole text's ids as little-endian 32-bit integers.

    A null or empty text has no tokens.  A special token's own string becomes that token.
    """
    return add_from_text(docs, T.StructType([T.StructField("tokens", T.BinaryType())]),
                         lambda texts: [[codec(vocabulary).encode(t.decode()) for t in texts]])


def decode_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``tokens`` replaced by the text they stand for, in ``decoded``."""
    kept = docs.drop("decoded", "tokens")
    names = kept.columns

    def run(batches):
        for batch in batches:
            texts = [codec(vocabulary).decode(t or b"")
                     for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in names] + [pa.array(texts, pa.string())],
                names + ["decoded"])

    return docs.mapInArrow(run, T.StructType(
        kept.schema.fields + [T.StructField("decoded", T.StringType())]))


def token_digests(spark: SparkSession, base: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text decoded from them."""
    vocabulary = read_vocabulary(vocabulary_path)
    encoded = add_tokens(read_table(spark, base, "documents").select("doc_id", "text"),
                         vocabulary)
    digests = encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return decode_tokens(digests, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
