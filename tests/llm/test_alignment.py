"""Aligned tokens against plain search, on texts made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicktide.llm import alignment, bpe, pieces

ODD = [None, "", " ", "a", "it's a test  of   spaces", "a▁b", "<|endoftext|> <s>", "中文 ñandú 😀",
       "xyzzy" * 300, "ab " * 900, "\n\n\t x", "internationalisation", "a", "\0\x01é"]


def test_links_and_groups_match_all_pairs():
    draw = random.Random(4)
    for _ in range(400):
        a = sorted({60, *draw.sample(range(1, 60), draw.randint(0, 40))})
        b = sorted({60, *[x for x in a if draw.random() < draw.choice([.5, .95])],
                    *draw.sample(range(1, 60), draw.randint(0, 9))})
        left, right, ends = alignment.align(np.array(a), np.array(b))
        expected = {(i, j) for i in range(len(a)) for j in range(len(b))
                    if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])}
        assert sorted(zip(left.tolist(), right.tolist())) == sorted(expected)
        assert sorted(a[i] for i in left[ends]) == sorted(set(a) & set(b))
    assert [len(v) for v in alignment.align(np.zeros(0, int), np.zeros(0, int))] == [0, 0, 0]


def plainly(texts: dict[int, str | None]) -> dict[int, tuple]:
    """The result of ``token_alignment`` by the libraries' own tokens and all pairs of ends."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=pieces.read_model())
    letters = bpe.byte_letters()
    found, holders = {}, Counter()
    for number, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                   [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else
                    second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if any(b"".join(s) != (" " + (text or "")).encode() for s in spelled):
            a, b, spelled = [], [], [[], []]
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups, links = [], []
        for low, high in zip([0, *common], common):
            sides = [[(i, e - len(t), e) for i, t, e in zip(ids, s, es) if low < e <= high]
                     for ids, s, es in zip((a, b), spelled, ends)]
            groups.append("|".join(",".join(str(i) for i, *_ in side) for side in sides))
            links += [(i, j) for i, s, e in sides[0] for j, t, f in sides[1]
                      if max(s, t) < min(e, f)]
        holders.update(set(links))
        found[number] = (len(a), len(b), groups, links)
    best = {}
    for (i, _), count in holders.items():
        best[i] = max(best.get(i, 0), count)
    return {number: (n_a, n_b, len(groups), len(links),
                     sum(holders[k] == best[k[0]] for k in links), sum(holders[k] for k in links),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for number, (n_a, n_b, groups, links) in found.items()}


def test_odd_and_stored_texts_match_plain_search(spark, tmp_path):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"],
                                             "sf0.001/documents.parquet")).collect()
    texts = dict(enumerate(ODD)) | {100 + r.doc_id: r.text for r in stored}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = alignment.token_alignment(spark, str(tmp_path)).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == plainly(texts)
    assert len(found) == len(texts)


def test_repeated_rows_null_ids_and_an_empty_table(spark, tmp_path):
    rows = [(None, "made up", 1), (7, "made up", 2), (7, "made up", 2), (8, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    found = alignment.token_alignment(spark, f"{tmp_path}/some").collect()
    assert sorted((row.doc_id or 0, row.n_links > 0) for row in found) == [
        (0, True), (7, True), (7, True), (8, False)]
    assert len({row.count_sum for row in found if row.n_links}) == 1
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.token_alignment(spark, f"{tmp_path}/none").count() == 0
