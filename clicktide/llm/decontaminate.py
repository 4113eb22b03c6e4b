"""Benchmark passages in documents, found in spite of small edits.

A random walk embeds a run of words so that runs a few edits apart agree in most places
(Chakraborty, Goldenberg and Koucky, 2016).  Items and item-sized windows of the documents that
agree in a few sampled places are candidates; walks and samples are repeated until the wanted
share of passages is found.  The exact edit distance then decides.  Short items, which leave a walk
too few steps, are found by their exact sequence of words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clicktide.llm.batches import add_from_text
from clicktide.llm.words import SIGNS, mix, utf8, word_hashes
from clicktide.sources.tables import read_table

#: Edits, in words, for each word of an item.
TOLERANCE = 0.2
#: Share of the passages at that distance that is to be found.
RECALL = 0.99
#: Places in which an embedded passage and its item then agree, at the least likely.
AGREEMENT = 0.45
#: Sampled places that must agree.
PLACES = 3
#: Samples taken from one walk.
SAMPLES = 8
#: Shorter items must be there word for word.
LEAST_WORDS = 8
#: Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff]")
#: A byte that no UTF-8 text has.  It separates words.
MARK = b"\xff"
SEPARATORS = SIGNS[:255] + b" "
#: Items that are sent to the documents at once; more take more passes.
BLOCK = 2000
LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType()),
    T.StructField("item_words", T.IntegerType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))


def walk(words: np.ndarray, begin: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """The embedding of the runs of words from each ``begin`` on, one column for each.

    Every step notes the word that it stands on, and moves on if that word's bit for the step
    is set.  Equal words have equal bits, so that two runs fall into step again after an edit.
    """
    bits = mix(words ^ mix(np.uint64([seed]))[0])
    place, out = begin.copy(), np.empty((steps, len(begin)), np.uint64)
    for step in range(steps):
        out[step] = words[place]
        place = place + ((bits[place] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
    return out


def spaced(text: bytes) -> bytes:
    """``text`` with marks around every character of a script without spaces."""
    if text.isascii() or not UNSPACED.search(decoded := text.decode("utf-8", "replace")):
        return text
    return UNSPACED.sub("\udcff\\g<0>\udcff", decoded).encode("utf-8", "surrogateescape")


def characters(text: bytes) -> int:
    """Length of a text without its marks."""
    return len(text.replace(MARK, b"").decode("utf-8", "replace"))


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from every place on."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(len(words) - size + 1, 0)
    return sum(words[i:i + count] * factor for i, factor in enumerate(factors))


def repeats(recall: float, agreement: float = AGREEMENT) -> int:
    """Samples needed for one to agree in all its places with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement ** PLACES))


def closest(item: list[int], words: list[int]) -> tuple[int, int]:
    """Fewest edits between ``item`` and any run of ``words``, and where the first such run ends.

    One column of the edit-distance table is held in the bits of two integers (Myers, 1999).
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, word in enumerate(words, 1):
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = (down | ~(across | up)) & full, up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1, less << 1
        steady = same | down
        up, down = (less | ~(steady | more)) & full, more & steady & full
        best = min(best, (edits, end))
    return best


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, rows: list[tuple[int, bytes]], tolerance: float = TOLERANCE,
                 recall: float = RECALL):
        hashes, owner, _, _ = word_hashes([spaced(text) for _, text in rows], SEPARATORS)
        self.tolerance, self.ids, self.items = tolerance, [], []
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, (item_id, _) in enumerate(rows):
            item = hashes[owner == number]
            if len(item) >= LEAST_WORDS:
                self.ids.append(item_id)
                self.items.append(item)
            elif len(item):
                self.short[len(item)][int(runs_of(item, len(item))[0])].append(item_id)
        self.slots = np.zeros(1 << 20, bool)
        bands = defaultdict(list)
        for number, item in enumerate(self.items):
            self.slots[item >> np.uint64(44)] = True
            bands[int(LEAST_WORDS * 1.25 ** int(math.log(len(item) / LEAST_WORDS, 1.25)))].append(number)
        self.bands = []
        draw = np.random.default_rng(17)
        for size, members in bands.items():
            # Windows begin at every ``stride``-th word; an item's are taken from as many words.
            stride = size // 4
            size -= stride - 1
            steps, walks = int(1.6 * size), []
            longest = max(len(self.items[m]) for m in members)
            padded = np.concatenate([np.append(self.items[m], np.zeros(steps, np.uint64))
                                     for m in members])
            begin = np.cumsum([0] + [len(self.items[m]) + steps for m in members[:-1]])
            begin = (begin[:, None] + np.arange(stride)).ravel()
            entries = np.repeat(members, stride)
            for seed in range(math.ceil(repeats(recall) / SAMPLES)):
                places = draw.integers(0, steps, (SAMPLES, PLACES))
                tables, embedded = [], walk(padded, begin, steps, seed)
                for keys in sample(embedded, places):
                    order = np.argsort(keys)
                    taken = np.zeros(1 << 16, bool)
                    taken[keys >> np.uint64(48)] = True
                    tables.append((taken, keys[order], order))
                walks.append((seed, places, tables, embedded))
            self.bands.append((size, stride, self.tolerance * longest, steps, entries, walks))

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Pairs of a window's first word and an item whose embeddings agree in one of the samples."""
        known = np.append(0, np.cumsum(self.slots[words >> np.uint64(44)]))
        found = [np.zeros((0, 2), np.int64)]
        for size, stride, edits, steps, entries, walks in self.bands:
            # A window with more unknown words than an item may have edits can't be its copy.
            begin = np.arange(0, len(words), stride)
            ends = np.minimum(begin + size, len(words))
            begin = begin[known[ends] - known[begin] >= size - edits]
            padded = np.append(words, np.zeros(steps, np.uint64))
            for seed, places, tables, theirs in walks:
                ours = walk(padded, begin, steps, seed)
                for keys, (taken, known_keys, order) in zip(sample(ours, places), tables):
                    hit = np.flatnonzero(taken[keys >> np.uint64(48)])
                    low = np.searchsorted(known_keys, keys[hit], "left")
                    count = np.searchsorted(known_keys, keys[hit], "right") - low
                    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    entry, hit = order[np.repeat(low, count) + nth], np.repeat(hit, count)
                    # The Hamming distance tells chance matches of common words apart.
                    near = (ours[:, hit] == theirs[:, entry]).mean(axis=0) >= AGREEMENT / 2
                    found.append(np.stack([begin[hit[near]], entries[entry[near]]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def exact(self, words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Short items, with first word and length of their first copy in each text."""
        for size, known in self.short.items():
            keys, seen = runs_of(words, size), set()
            for begin in np.flatnonzero(np.isin(keys, np.array(list(known), np.uint64))).tolist():
                place = owner[begin], keys[begin]
                if owner[begin + size - 1] == owner[begin] and place not in seen:
                    seen.add(place)
                    yield from ((item_id, begin, size) for item_id in known[int(keys[begin])])

    def find(self, texts: list[bytes]) -> list[list[dict]]:
        """The closest run for each item that is within its edits in each text."""
        texts = [spaced(text) for text in texts]
        words, owner, first, end = word_hashes(texts, SEPARATORS)
        out: list[list[dict]] = [[] for _ in texts]

        def note(item_id: int, edits: int, size: int, start: int, stop: int) -> None:
            text = texts[owner[start]]
            begin = characters(text[:first[start]])
            out[owner[start]].append({
                "item_id": item_id, "edits": edits, "item_words": size, "start": begin,
                "end": begin + characters(text[first[start]:end[stop - 1]])})

        for item_id, start, size in self.exact(words, owner):
            note(item_id, 0, size, start, start + size)
        spans: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for begin, item in self.candidates(words).tolist():
            size = len(self.items[item])
            slack = size // 4 + int(self.tolerance * size) + 1
            runs = spans[owner[begin], item]
            if runs and begin - slack <= runs[-1][1]:
                runs[-1][1] = begin + size + slack
            else:
                runs.append([begin - slack, begin + size + slack])
        for (text, item), runs in spans.items():
            pattern = self.items[item].tolist()
            low, high = np.searchsorted(owner, [text, text + 1])
            allowed, matches = self.tolerance * len(pattern), []
            for start, stop in runs:
                start, stop = max(start, low), min(stop, high)
                run = words[start:stop].tolist()
                if len(set(pattern).difference(run)) <= allowed:
                    edits, length = closest(pattern, run)
                    matches.append((edits, start, start + length))
            edits, start, stop = min(matches, default=(len(pattern), 0, 0))
            if edits <= allowed:
                _, length = closest(pattern[::-1], words[start:stop][::-1].tolist())
                note(self.ids[item], edits, len(pattern), stop - length, stop)
        return out


def sample(embedded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One key for each sample and column: what the column holds in the sampled places."""
    factors = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([sum(embedded[place] * factor for place, factor in zip(chosen, factors))
                     for chosen in places])


def blocks(items: DataFrame, size: int = BLOCK) -> Iterator[list[tuple[int, bytes]]]:
    rows = items.select("item_id", "text").distinct().toLocalIterator()
    while part := list(islice(rows, size)):
        yield list(zip([r.item_id for r in part], utf8([r.text for r in part])))


def add_leaks(docs: DataFrame, items: DataFrame, tolerance: float = TOLERANCE,
              recall: float = RECALL) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``item_id``, ``text`` that each whole text holds.

    Words are compared without case and signs.  A leak gives the edits between item and
    passage, in words, and the passage's place in characters.  Items of fewer than eight words must
    be there without edits.  Each character of a script without spaces counts as a word.  Null and
    empty texts and items have no leaks.
    """
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    for rows in blocks(items):
        block = Items(rows, tolerance, recall)
        out = add_from_text(out, T.StructType([T.StructField("found_leaks", LEAKS)]),
                            lambda texts, block=block: [block.find(texts)])
        out = out.withColumn("leaks", F.concat("leaks", "found_leaks")).drop("found_leaks")
    return out


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a stored document holds, one row for each pair."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return add_leaks(docs, read_table(spark, base, "benchmark")).select(
        "doc_id", F.inline("leaks"))
