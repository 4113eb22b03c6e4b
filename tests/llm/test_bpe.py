"""Byte-level BPE against the tokenizers library, on texts made up for these tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktide.llm import bpe

ODD = ["", " ", "  ", "   a", "a  b", "a   b", "a\n \n b", "a \n b ", "end  ", "x\t\t y\r\n",
       "it's 's 'll'd", "<|endoftext|> a<|endoftext|><|endoftext|>", "\x1c\x1d \x1e a",
       "naïve    　日本語 é 😀😀", "a" * 5000, " " * 3000 + "b", "ab" * 2000 + "é" * 900,
       "\n" * 2500, "1234567890" * 300, "'s" + "x" * 3000, "!?" * 1500 + " z", "\0\x01"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_vocabulary(), leaf=64)


def ids(codec, text):
    return np.frombuffer(codec.encode(text), "<u4").tolist()


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_have_the_library_s_tokens(library, codec, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(codec, text) == expected
    assert codec.decode(codec.encode(text)) == library.decode(expected, skip_special_tokens=False)


def test_random_texts_and_long_pieces(library, codec):
    draw = random.Random(5)
    for alphabet in ("ab", "the in", "aeiou\n ", "ationhe", "é日 a", "01 ,.'s\t", "=- ", "AaBb"):
        for size in (10, 100, 1000, 4000):
            text = "".join(draw.choice(alphabet) for _ in range(size))
            assert ids(codec, text) == library.encode(text, add_special_tokens=False).ids


def test_table_with_nulls_and_extra_columns(spark, library):
    rows = [(1, None, "x"), (2, "", "y"), (3, "made up text", None), (3, "made up text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.add_tokens(docs, vocabulary)
    assert encoded.columns == ["doc_id", "text", "tokens"]
    decoded = bpe.decode_tokens(encoded, vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in decoded] == ["", "", "made up text", "made up text"]
    assert bpe.add_tokens(docs.limit(0), vocabulary).count() == 0


def test_digests_of_stored_documents(spark, library):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = bpe.token_digests(spark, base).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        packed = np.array(expected, "<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(expected), hashlib.sha256(packed).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
