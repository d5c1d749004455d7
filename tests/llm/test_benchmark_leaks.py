"""Edited benchmark passages against a plain edit-distance table."""

from __future__ import annotations

import random

from runlens.llm.benchmark_leaks import Item, find_leaks, plain


def closest(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item):
        new = [i + 1]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (12, 30))
        assert Item(0, item, 0).best(text)[0] == closest(item, text)


def test_finds_every_item_within_the_budget(spark):
    rng = random.Random(5)
    letters = "abcdefghij "
    items = [(i, plain("".join(rng.choices(letters, k=rng.randrange(60, 200))))) for i in range(12)]
    rows = [(None, None, 1), (1, "", 1), (2, items[0][1].upper().replace(" ", "\n "), 1)]
    for n in range(60):
        item = list(rng.choice(items)[1])
        for _ in range(rng.randrange(14)):
            at = rng.randrange(len(item))
            item[at:at + rng.randrange(2)] = rng.choice(letters)
        rows.append((10 + n, "".join(rng.choices(letters, k=80)) + "".join(item) + "".join(rng.choices(letters, k=80)), 1))
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (90, None), (91, " "), items[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in find_leaks(documents, benchmark, 0.06).collect()}
    expected = {(d, i, closest(t, plain(text or ""))) for d, text, _ in rows for i, t in items
                if text and closest(t, plain(text)) <= int(0.06 * len(t))}
    assert {f[:2] for f in found} == {e[:2] for e in expected} and len(expected) > 20
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_finds_items_at_the_edges_of_a_text_and_with_repeated_phrases(spark):
    rng = random.Random(8)

    def fill(n):
        return "".join(rng.choices("abcdefghij", k=n))

    item, phrase = fill(100), fill(14)
    # the phrase is the second of seven pieces; with edits before it, its repetition is the first piece that is found
    again = fill(14) + phrase + fill(30) + phrase + fill(28)
    edited = "".join("z" if i in (5, 20, 35, 50, 57) else c for i, c in enumerate(again))
    texts = [item[1:], item[:3] + item[4:], item[:-1], fill(30) + item[:-2], edited, fill(50) + edited + fill(50)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item), (1, again)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in find_leaks(documents, benchmark, 0.06).collect()}
    assert found == {(d, i, n) for d, text in enumerate(texts) for i, t in enumerate((item, again))
                     if (n := closest(t, text)) <= int(0.06 * len(t))} and len(found) == len(texts)
