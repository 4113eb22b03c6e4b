"""Near-duplicate classes against a comparison of all pairs of made-up texts."""

import random
import re
import tracemalloc

import pytest

from clicktide.llm import jaccard

DRAW = random.Random(23)
SCHEMA = "doc_id long, text string, key string, class string"


def prose(size):
    return [f"w{DRAW.randrange(400)}" for _ in range(size)]


def texts():
    out = [None, "", " \t", "one two", "One  TWO", "one two three", "É x", "é x"]
    notice = prose(30)
    for size in (6, 12, 40, 120):
        for _ in range(4):
            first = prose(size)
            for edits in (0, 1, 1, 2, 3, 5):
                words = list(first)
                for _ in range(edits if size > 12 else edits // 2):
                    words[DRAW.randrange(len(words))] = f"w{DRAW.randrange(400)}"
                out.append(" ".join(words))
    # Many texts share a notice, some hold little else, and one group has many members.
    out += [" ".join(notice + prose(size)) for size in (1, 2, 3, 5, 8, 40) for _ in range(6)]
    crowd = prose(60)
    for _ in range(40):
        words = list(crowd)
        words[DRAW.randrange(60)] = "other"
        words[DRAW.randrange(60)] = "another"
        out.append(" ".join(words))
    return out


def expected(rows):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        sets[key] = set(runs)
    low = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {key: (len(sets[key]), low[key]) for key in sets}


def classes(spark, rows):
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return [(r.doc_id, (r.n_shingles, r.component_id)) for r in jaccard.near_duplicates(docs).collect()]


@pytest.mark.parametrize("frequent, times", [(jaccard.FREQUENT, 1), (5, 1), (5, 2)])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, frequent, times):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    rows = list(enumerate(texts()))
    DRAW.shuffle(rows)
    found = classes(spark, rows * times)
    assert len(found) == times * len(rows)
    assert dict(found) == expected(rows) and len(set(found)) == len(rows)


def test_an_id_with_two_texts(spark):
    one, two, other = (" ".join(prose(size)) for size in (30, 40, 50))
    found = classes(spark, [(1, one), (1, two), (2, one), (3, two), (4, other)])
    assert sorted(found) == [(1, (26, 1)), (1, (36, 1)), (2, (26, 1)), (3, (36, 1)), (4, (46, 4))]


def test_empty_table(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sets_differ_in_at_least_as_many_shingles_as_their_marks_in_bits():
    texts = [" ".join(words).encode() for words in (prose(300), prose(900), prose(8)) for _ in range(2)]
    texts += [text[len(text) // 9:] for text in texts] + [b"one"]
    sets = jaccard.shingle_sets(texts)
    for a in sets:
        for b in sets:
            bits = int.from_bytes((jaccard.marks(a) ^ jaccard.marks(b)).tobytes()).bit_count()
            assert bits <= len(set(a.tolist()) ^ set(b.tolist()))


def test_shingles_of_many_texts_take_little_memory():
    texts = [b" ".join(b"w%d" % (i * j % 9973) for j in range(1000)) for i in range(2000)]
    tracemalloc.start()
    sets = jaccard.shingle_sets(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * sum(s.nbytes for s in sets) + (32 << 20)


def test_texts_of_unlike_candidates_are_not_moved(spark, monkeypatch):
    written = {}

    def stored(frame, purpose, store=jaccard.stored):
        written.setdefault(purpose, []).append(store(frame, purpose))
        return written[purpose][-1]

    monkeypatch.setattr(jaccard, "stored", stored)
    passage, copied = prose(150), prose(200)
    rows = [" ".join(passage + prose(150)) for _ in range(12)] + [
        " ".join(copied + prose(4)) for _ in range(2)]
    found = dict(classes(spark, list(enumerate(rows))))
    assert [found[i][1] for i in range(14)] == [*range(13), 12]
    assert sum(pairs.count() for pairs in written["candidates"]) == 1
