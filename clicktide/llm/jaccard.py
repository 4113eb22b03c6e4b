"""Near-duplicate documents: a Jaccard join of word-shingle sets with adaptive prefixes.

The shingles of a document are ordered from rare to frequent ones, and then by their hash.  How
frequent they are is told by a table of fixed size that counts them roughly; any order that all
documents share keeps every link.  Two sets with the wanted similarity share at least ``m``
shingles of their prefixes if these are ``m - 1`` longer than a plain prefix filter needs.  Documents whose prefix holds frequent shingles, and so would cost many
candidates, get longer prefixes, and must share more of them before they are compared.  With
more shared shingles than frequent ones, frequent ones needn't be paired at all.

Documents that may share frequent shingles only are crowded.  Their sets are ordered anew, by
how many crowded documents have a shingle, so that prefixes hold the rarest ones: a passage
that many texts quote no longer makes candidates of them.

Candidates are first compared with one document of each shingle's bucket only.  Pairs that this
has already put into one class aren't compared again, which spares large groups of copies.  A few
bytes of marks for each set rule out most other candidates, so that few texts have to be moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clicktide.llm.batches import text_parts
from clicktide.llm.components import connected_components, stored
from clicktide.llm.words import BLANKS, mix, slices, word_hashes
from clicktide.sources.tables import read_table

#: Words in a shingle, and the similarity in hundredths.
WORDS, SIMILARITY = 5, 80
#: Prefix shingles that any two documents must share, if they have so many.
SHARED = 4
#: Shingles that more sets have in their prefixes aren't paired.
FREQUENT = 100
#: Counters of the table of frequencies, and how many are summed together.
SLOTS, TOGETHER = 1 << 20, 1 << 12
#: Texts whose words are hashed together; this takes about ten times their size.
TOGETHER_BYTES = 1 << 20
#: Bits of a set's marks.
MARKS = 512
FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The ordered set of shingle hashes of every text.

    A text with fewer words has one shingle of them all; a text without words has none.
    """
    return [own for part in slices([len(t) for t in texts], TOGETHER_BYTES) for own in _sets(texts[part])]


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    words, owner, _, _ = word_hashes(texts, BLANKS)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    runs = max(len(words) - WORDS + 1, 0)
    shingles = mix(sum(words[i:i + runs] * FACTORS[i] for i in range(WORDS)))
    out = []
    for begin, end in zip(bounds, bounds[1:]):
        if end - begin >= WORDS:
            out.append(np.unique(shingles[begin:end - WORDS + 1]))
        else:
            few = words[begin:end]
            out.append(mix((few * FACTORS[:len(few)]).sum(keepdims=True) + np.uint64(len(few)))
                       if len(few) else few)
    return out


def needed(size):
    """Shingles that a set of ``size`` shares with any similar one, at the least."""
    return (SIMILARITY * size + 99) // 100


def needed_sql(size: str) -> Column:
    """``needed`` for a column."""
    return F.expr(f"({SIMILARITY} * {size} + 99) div 100")


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def marks(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``MARKS`` kinds of shingles: whether the set has an odd number of them.

    A shingle that only one of two sets has changes one bit.  So two sets differ in at least as
    many shingles as their marks differ in bits.
    """
    kind = (shingles % np.uint64(MARKS)).astype(np.int64)
    return np.packbits(np.bincount(kind, minlength=MARKS) & 1 == 1).view(np.int64)


def rough_counts(docs: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each counter.  Many shingles share a counter."""
    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, texts in text_parts(batch, 0):
                total += np.bincount(slots(np.concatenate(shingle_sets(texts))), minlength=SLOTS)
        parts = total.reshape(-1, TOGETHER)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int64()), pa.array([p.tobytes() for p in parts])],
            ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"part": table.column("part")[:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(
        add, schema).collect()
    counts = np.zeros((SLOTS // TOGETHER, TOGETHER), np.int64)
    for row in found:
        counts[row.part] = np.frombuffer(row.counts, np.int64)
    return counts.ravel()


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """How frequent the shingles of each counter are: 0 for usual ones, else the larger the more.

    A counter is above the usual if it exceeds what rare shingles give by six times their spread;
    each level doubles that.
    """
    usual = np.median(counts)
    above = (counts - usual) / (6 * (usual ** 0.5 + 1))
    return np.where(above > 1, 1 + np.log2(np.maximum(above, 1)), 0).astype(np.uint8)


def describe(texts: list[bytes], levels: np.ndarray) -> list[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Size, set id, shared shingles asked for, marks, and prefix of each text's set.

    A set that comes again among these texts has no prefix the second time.
    """
    out, seen = [], {}
    for own in shingle_sets(texts):
        key = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)
        if key in seen:
            out.append((len(own), key, *seen[key], own[:0]))
            continue
        level, marked = levels[slots(own)], marks(own)
        plain = len(own) - needed(len(own)) + SHARED
        frequent = max(0, min(plain, len(own)) - int((level == 0).sum()))
        if level.any():
            own = own[np.argsort(level, kind="stable")]
        shared = min(SHARED + 2 * frequent, needed(len(own)))
        seen[key] = shared, marked
        out.append((len(own), key, shared, marked, own[:len(own) - needed(len(own)) + shared]))
    return out


def add_sets(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            for rows, texts in text_parts(batch, 2):
                size, key, shared, marked, prefix = zip(*describe(texts, levels))
                ends = np.cumsum([0] + [len(p) for p in prefix])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1),
                     pa.array(size, pa.int64()), pa.array(key, pa.int64()), pa.array(shared, pa.int32()),
                     pa.array(marked, pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.concatenate(prefix).view(np.int64)))],
                    ["doc_id", "hash", "size", "key", "shared", "marks", "prefix"])

    return docs.select("doc_id", F.xxhash64("text").alias("hash"), "text").mapInArrow(
        run, "doc_id long, hash long, size long, key long, shared int, marks array<long>, prefix array<long>")


#: Shingles that similar sets ``a`` and ``b`` have in common, at the least.
OVERLAP = f"({SIMILARITY} * (size_a + size_b) + {99 + SIMILARITY}) div {100 + SIMILARITY}"
#: Shingles that only one of them has, at the least.
DIFFERENT = "aggregate(zip_with(marks_a, marks_b, (x, y) -> bit_count(x ^ y)), 0, (n, bits) -> n + bits)"


def possible(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Those pairs of sets ``a``, ``b`` that can be similar by their sizes and marks."""
    for name in "ab":
        pairs = pairs.join(facts.select(*(F.col(c).alias(name if c == "key" else f"{c}_{name}")
                                          for c in ("key", "size", "marks"))), name)
    return pairs.where(f"least(size_a, size_b) >= {OVERLAP}").where(
        f"size_a + size_b - {DIFFERENT} >= 2 * ({OVERLAP})").select("a", "b")


def similar(pairs: DataFrame, facts: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs of sets ``a``, ``b`` whose similarity, counted exactly, is high enough."""
    pairs = stored(possible(pairs, facts), "candidates")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = texts.join(asked, "key", "left_semi")
    first = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))

    def run(batches):
        for batch in batches:
            for rows, *columns in text_parts(batch, 2, 3):
                left, right = map(shingle_sets, columns)
                both = np.array([len(np.intersect1d(a, b, assume_unique=True))
                                 for a, b in zip(left, right)])
                union = np.array([len(a) + len(b) for a, b in zip(left, right)]) - both
                yield rows.select(["a", "b"]).filter(
                    pa.array(100 * both >= SIMILARITY * union))

    return pairs.join(first, "a").join(second, "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def crowded_keys(facts: DataFrame) -> DataFrame:
    """Sets that can have a similar one with which they share frequent prefix shingles only.

    Of two such sets, the one that must share fewer has as many frequent shingles as that.  The
    other has these too, and a size near to it.
    """
    frequent = facts.select("key", "size", "shared", "hot", F.explode("frequent").alias("token"))
    sizes = frequent.where("hot >= shared").groupBy("token").agg(
        F.min("size").alias("least"), F.max("size").alias("most"))
    return frequent.join(sizes, "token").where(
        f"100 * size >= {SIMILARITY} * least and {SIMILARITY} * size <= 100 * most").groupBy(
        "key", "size").agg(F.count("*").alias("n")).where(
        F.col("n") >= F.least(F.lit(SHARED), needed_sql("size"))).select("key")


def crowded_sets(texts: DataFrame) -> DataFrame:
    """The rarest shingles of these sets, a row for each that another set has among its own too.

    Similar sets have at least one of them in common.  ``place`` counts a set's shingles from the
    rarest to the most frequent one; ``alone`` is how many of them surely no other set has.  Rough
    counts tell which shingles come first, as far as they can tell them apart, and exact ones
    the rest.  So a set's frequent shingles are never written out.
    """
    counts = rough_counts(texts)
    step = 1 + int(6 * np.median(counts) ** 0.5)

    def run(batches):
        for batch in batches:
            for found, texts in text_parts(batch, 2):
                rows, alone, levels, tokens = [], [], [], []
                for row, own in enumerate(shingle_sets(texts)):
                    count = counts[slots(own)]
                    level, last = count // step, len(own) - needed(len(own))
                    first = level <= np.partition(level, last)[last]
                    rows.append(np.full(first.sum(), row))
                    alone.append(np.full(first.sum(), (count == 1).sum()))
                    levels.append(level[first])
                    tokens.append(own[first].view(np.int64))
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [found.column(0).take(rows), found.column(1).take(rows),
                     *(pa.array(np.concatenate(c)) for c in (alone, levels, tokens))],
                    ["key", "size", "alone", "level", "token"])

    tokens = stored(texts.select("key", "size", "text").mapInArrow(
        run, "key long, size long, alone long, level long, token long"), "crowded-shingles")
    members = tokens.groupBy("token").agg(F.count("*").alias("members"))
    ordered = tokens.join(members, "token").groupBy("key", "size", "alone").agg(
        F.sort_array(F.collect_list(F.struct("level", "members", "token"))).alias("order"))
    return stored(ordered.select("key", "size", "alone", F.posexplode("order").alias("place", "of"))
                  .where("of.members > 1").where(F.col("place") <= F.col("size") - needed_sql("size"))
                  .select("key", "size", "alone", "place", "of.token"), "crowded-sets")


#: Whether they can have so many, as no other set has some of their shingles.
ABLE = f"least(size_a - alone_a, size_b - alone_b) >= {OVERLAP}"


def central_pairs(crowded: DataFrame) -> DataFrame:
    """Pairs of sets and the most central one of those that share one of their rarest shingles.

    The text from which a group of copies was edited has no shingle of its own, so that most
    of the group is similar to it.
    """
    order = F.struct("alone", -F.col("size"), "key")
    central = crowded.groupBy("token").agg(*(F.min_by(c, order).alias(f"{c}_b")
                                            for c in ("key", "size", "alone")))
    return crowded.withColumnsRenamed({"size": "size_a", "alone": "alone_a"}).join(
        central, "token").where(f"key <> key_b and {ABLE}").select(
        F.least("key", "key_b").alias("a"), F.greatest("key", "key_b").alias("b")).distinct()


def with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    return rows.join(classes, rows.key == classes.node, "left").withColumn(
        "class", F.coalesce("component", "key")).drop("node", "component")


def two_sides(rows: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of rows that have a token in common, but not the class."""
    a, b = (rows.select("token", *(F.col(c).alias(name if c == "key" else f"{c}_{name}")
                                   for c in rows.columns if c != "token")) for name in "ab")
    return a.join(b, "token").where("a < b and class_a <> class_b")


def rare_pairs(buckets: DataFrame, classes: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs of sets in different classes that share as many prefix shingles as they must, at
    least one of them not frequent."""
    pairs = two_sides(with_class(buckets.where(F.col("members") <= FREQUENT).select(
        "token", "key"), classes)).groupBy("a", "b").agg(F.count("*").alias("n"))
    for name in "ab":
        pairs = pairs.join(facts.select(*(F.col(c).alias(name if c == "key" else f"{c}_{name}")
                                          for c in ("key", "shared", "hot"))), name)
    return pairs.where("n + least(hot_a, hot_b) >= least(shared_a, shared_b)").select("a", "b")


def crowded_pairs(crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of crowded sets in different classes that share one of their rarest shingles.

    With rare shingles first, one is enough to tell: the rest of both sets after it must still
    hold all others that they have to share.
    """
    return two_sides(with_class(crowded, classes)).where(
        f"least(size_a - place_a, size_b - place_b) >= {OVERLAP} and {ABLE}").select(
        "a", "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of documents ``doc_id``, ``text`` that are linked by similar shingle sets.

    Words are what white space separates, with A to Z in lower case; two documents are linked
    when their sets of five-word shingles have a Jaccard similarity of 0.8 or more.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.  Null
    and empty texts are linked with nothing.  Every row of a repeated id has a row in the result.
    """
    described = stored(add_sets(docs, frequency_levels(rough_counts(docs))), "shingle-sets")
    sets = described.where("size > 0").groupBy("key").agg(
        F.min(F.struct("doc_id", "hash", "marks")).alias("first"), F.min("shared").alias("shared"),
        F.max("size").alias("size"))
    by_token = Window.partitionBy("token")
    buckets = stored(
        described.select("key", F.explode("prefix").alias("token")).repartition("token")
        .dropDuplicates(["token", "key"]).select(
            "token", "key", F.count("*").over(by_token).alias("members"),
            F.min("key").over(by_token).alias("low"), F.max("key").over(by_token).alias("high"))
        .where("members > 1"), "buckets")
    frequent = F.collect_list(F.when(F.col("members") > FREQUENT, F.col("token")))
    facts = stored(buckets.groupBy("key").agg(frequent.alias("frequent")).join(sets, "key").select(
        "key", "frequent", F.size("frequent").alias("hot"), "shared", "size", "first.*"), "set-facts")
    # An id may have several rows; one text of each set is enough.
    chosen = facts.select("key", "size", "doc_id", "hash")
    texts = stored(docs.select("doc_id", F.xxhash64("text").alias("hash"), "text").join(
        chosen, ["doc_id", "hash"]).dropDuplicates(["doc_id", "hash", "key"]).select(
        "key", "size", "text"), "compared-texts")

    def hubs(hub: str) -> DataFrame:
        return buckets.where(F.col("members") <= FREQUENT).where(F.col("key") != F.col(hub)).groupBy(
            F.col("key").alias("a"), F.col(hub).alias("b")).agg(F.count("*").alias("n"))

    chosen = hubs("low").unionByName(hubs("high")).join(
        facts.select(F.col("key").alias("a"), "shared", "hot"), "a").where(
        "n + hot >= shared").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    crowded = crowded_sets(texts.join(stored(crowded_keys(facts), "crowded-keys"),
                                      "key", "left_semi"))
    links = stored(similar(chosen.unionByName(central_pairs(crowded)).distinct(), facts, texts), "links")
    classes = connected_components(links)
    pairs = rare_pairs(buckets, classes, facts).unionByName(crowded_pairs(crowded, classes))
    more = stored(similar(pairs.distinct(), facts, texts), "more-links")
    classes = connected_components(links.unionByName(more))
    placed = described.join(classes, described.key == classes.node, "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "key")).alias("class"))
    lowest = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("low"))
    return placed.join(lowest, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("low", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near-duplicates among all stored documents."""
    return near_duplicates(read_table(spark, base, "documents"))
