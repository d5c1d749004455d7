"""Exact copies against a plain grouping, on texts made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from runlens.llm.exact_copies import START, drop_copies, find_copies


def test_groups_equal_a_plain_grouping(spark):
    rng = random.Random(4)
    start = "s" * START
    texts = [start + "a", start + "b", start, "", None, "Ä", "ä", "a", "a ", "a" * 100_000, "a" * 99_999 + "b"]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(1000 + i, f"single {i}") for i in range(300)]
    rows += [(2000 + i, "a very common text") for i in range(500)] + [(None, "a"), (None, "no id"), (None, "no id"), (7, "twice"), (7, "twice")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "mine", 3) for r in rows], "doc_id long, text string, kept string, n int").repartition(7)

    members = defaultdict(list)
    for doc_id, text in rows:
        members[text or ""].append(doc_id)
    expected = sorted((str(i), str(max((m for m in ids if m is not None), default=None)), len(ids))
                      for ids in members.values() for i in ids)
    found = find_copies(table)
    assert found.columns == ["doc_id", "n", "keep_id", "group_size", "kept"]
    found = found.collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(members)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)

    left = drop_copies(table)
    assert left.columns == table.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(members)


def test_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert find_copies(table).count() == 0
    assert drop_copies(table).count() == 0
