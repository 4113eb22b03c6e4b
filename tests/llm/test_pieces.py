"""SentencePiece encoding against the sentencepiece library and plain merging, on texts made up
for these tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from clicktide.llm import pieces

ODD = ["", " ", "  ", "   a", "a  b ", "a\n \n b\t", "a▁b ▁", "<s> </s><unk> <0x41>", "naïve 中文 가 😀😀",
       "x" * 3000, " " * 700 + "b", "ab" * 900 + "é" * 90, "\n" * 500, "12 345", "\0\x01", "==" * 99]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.read_model())


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(pieces.read_model())


def ids(tokens):
    return np.frombuffer(tokens, "<u4").tolist()


def test_odd_and_random_texts_have_the_library_s_pieces(library, codec):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice(letters) for _ in range(size))
                   for letters in ("ab ", "the in", "é中 a▁\n", "01 .,'", "ationheng", "=- \t")
                   for size in (3, 30, 300, 1500)]
    for text, tokens in zip(texts, codec.encode(texts)):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert ids(tokens) == expected
        assert codec.decode(tokens) == library.decode(expected)
    assert ids(codec.encode(["a b"], marks=False)[0]) == library.encode("a b")


def plainly(text, scores):
    """Merge the best pair, of equal ones the leftmost, one at a time."""
    parts = list(text)
    while True:
        able = [(-scores[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if a + b in scores]
        if not able:
            return parts
        i = min(able)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_any_order_of_merges_is_kept():
    """Random vocabularies, in which longer pieces may come before or level with shorter ones."""
    draw = random.Random(8)
    for _ in range(60):
        found = {"".join(draw.choice("abc") for _ in range(draw.randint(2, 5))) for _ in range(12)}
        names = ["▁", "a", "b", "c", *sorted(found)]
        scores = {p: (i, float(draw.randint(-8, 0))) for i, p in enumerate(names)}
        words = ["".join(draw.choice("abcx") for _ in range(draw.randint(1, 25)))
                 for _ in range(40)]
        symbols, counts = pieces.Merges(scores, len(names)).apply(words)
        merged = [names[s] if s < len(names) else chr(s - len(names)) for s in symbols]
        assert merged == [p for word in words for p in plainly(word, scores)]
        assert counts.tolist() == [len(plainly(word, scores)) for word in words]


def test_table_with_nulls_repeated_rows_and_extra_columns(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, "made up text", None), (3, "made up text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    model = pieces.read_model()
    encoded = pieces.add_pieces(docs, model)
    assert encoded.columns == ["doc_id", "text", "tokens"]
    assert ids(encoded.where("doc_id = 1").first().tokens) == [1, 2]
    decoded = pieces.decode_pieces(encoded, model).orderBy("doc_id").collect()
    assert [r.decoded for r in decoded] == ["", "", "made up text", "made up text"]
    assert pieces.add_pieces(docs.limit(0), model).count() == 0


def test_digests_of_stored_documents(spark, library):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = pieces.piece_digests(spark, base).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        packed = np.array(expected, "<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(expected), hashlib.sha256(packed).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(
            library.decode(expected).encode()).hexdigest()
