"""Repeated passages against a search for every 50-byte string, in made-up texts."""

import random
import time

import numpy as np

from clicktide.llm import suffixes

DRAW = random.Random(31)
SCHEMA = "doc_id long, text string, kept string, run string"


def prose(size):
    return "".join(DRAW.choice("abcdé ") for _ in range(size))


def texts():
    passages = [prose(size) for size in (49, 50, 51, 60, 84, 85, 120, 400)]
    out = [None, "", "short", "x" * 49, "x" * 50, "x" * 300, "x" * 70]
    for passage in passages:
        for _ in range(4):
            out.append(prose(DRAW.randrange(90)) + passage + prose(DRAW.randrange(90)))
        cut = DRAW.randrange(len(passage))
        out.append(passage[cut:] + passage + prose(5) + passage[:cut])
    copy = prose(700)
    out += [copy] * 5 + [copy[:300] + "!" + copy[300:], copy[1:], prose(20) + copy[200:260]]
    return out


def expected(rows):
    first, out = {}, {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(key, first.get(data[i:i + 50], key))
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < key:
                gone[i:i + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_removed_bytes_equal_a_search_for_all_strings(spark):
    rows = list(enumerate(texts()))
    DRAW.shuffle(rows)
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    found = suffixes.remove_repeats(docs)
    assert found.columns == ["doc_id", "text", "run", "n_bytes", "n_removed", "n_spans", "kept"]
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
            for r in found.collect()} == expected(rows)


def test_empty_table(spark):
    assert suffixes.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_hashes_of_many_lists_take_no_time_for_each_pair_of_lists():
    lists = [np.arange(i * 1000, i * 1000 + 2000, dtype=np.uint64) for i in range(1000)]
    start = time.process_time()
    found = suffixes.held_again(lists)
    assert time.process_time() - start < 3
    assert not found[0][:1000].any() and found[0][1000:].all()
    assert all(again.all() for again in found[1:-1])
    assert found[-1][:1000].all() and not found[-1][1000:].any()
