"""Edited benchmark passages, planted in made-up documents, and exact edit distances."""

import random

from clicktide.llm.decontaminate import Items, add_leaks, closest

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choice("aeioustrnl") for _ in range(DRAW.randint(2, 7))) for _ in range(900)]
COMMON = WORDS[:40]


def prose(size):
    return [DRAW.choice(COMMON if DRAW.random() < 0.6 else WORDS) for _ in range(size)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        place = DRAW.randrange(len(words))
        words[place:place + DRAW.randint(0, 1)] = [DRAW.choice(WORDS)] * DRAW.randint(0, 1)
    return words


def test_closest_run_by_brute_force():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    for _ in range(60):
        item = [DRAW.randrange(4) for _ in range(DRAW.randint(1, 7))]
        words = [DRAW.randrange(4) for _ in range(DRAW.randint(0, 12))]
        best = min(distance(item, words[i:j]) for i in range(len(words) + 1)
                   for j in range(i, len(words) + 1))
        assert closest(item, words)[0] == best


def test_recall_of_edited_passages_and_no_false_alarm():
    items = [prose(DRAW.randint(12, 70)) for _ in range(60)]
    found = planted = 0
    index = Items([(i, " ".join(item).encode()) for i, item in enumerate(items)])
    for i, item in enumerate(items):
        for edits in (0, int(0.1 * len(item)), int(0.2 * len(item))):
            text = " ".join(prose(200) + edited(item, edits) + prose(100)).upper()
            leaks = index.find([text.encode()])[0]
            planted += 1
            found += any(leak["item_id"] == i for leak in leaks)
            assert edits or leaks[0]["edits"] == 0
            assert edits or text[leaks[0]["start"]:leaks[0]["end"]] == " ".join(item).upper()
    assert found >= 0.95 * planted
    assert not any(index.find([" ".join(prose(3000)).encode() for _ in range(50)]))


def test_short_items_word_for_word():
    items = ["Who wrote the first long novel?", "yes", "\u8c01\u5199\u4e86\u8fd9\u672c\u4e66",
             "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed", ""]
    texts = ["So, who wrote the FIRST long novel", "who wrote the second long novel", "yes and yes",
             f"\u00e9t\u00e9 \u6211\u95ee{items[2]}\u5417", f"\u4ed6\u8bf4{items[3]}\u73a9", "", "who wrote the first long",
             "novel"]
    found = Items([(i, item.encode()) for i, item in enumerate(items)]).find([t.encode() for t in texts])
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[0], [], [1], [2], [3], [], [], []]
    assert [texts[i][found[i][0]["start"]:found[i][0]["end"]] for i in (0, 2, 3, 4)] == [
        "who wrote the FIRST long novel", "yes", items[2], items[3]]


def test_search_equals_brute_force_over_small_texts():
    items = [prose(DRAW.randint(1, 7)) for _ in range(40)]
    texts = [prose(DRAW.randint(0, 60)) + DRAW.choice(items) + prose(DRAW.randint(0, 5)) for _ in range(60)]
    found = Items([(i, " ".join(item).encode()) for i, item in enumerate(items)]).find(
        [" ".join(text).encode() for text in texts])
    for text, leaks in zip(texts, found):
        assert {leak["item_id"] for leak in leaks} == {
            i for i, item in enumerate(items)
            if any(text[at:at + len(item)] == item for at in range(len(text)))}


def test_tables_with_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"so: {item.replace(' ', ', ')}!", "x"), (2, None, "x"), (3, "", "x"), (4, "one two", "x"),
         (1, f"so: {item.replace(' ', ', ')}!", "x")], "doc_id long, text string, leaks string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "one two")],
                                  "item_id long, text string")
    rows = add_leaks(docs, items).orderBy("doc_id").collect()
    assert [[leak.item_id for leak in r.leaks] for r in rows] == [[9, 7], [9, 7], [], [], [9]]
    assert (rows[0].leaks[1].start, rows[0].leaks[1].edits) == (4, 0)
    assert add_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0
    assert add_leaks(docs.limit(0), items).count() == 0
