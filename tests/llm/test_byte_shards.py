"""Byte shards: near-equal sizes, whole groups of equal texts, gapless slots."""

from __future__ import annotations

import random

from runlens.llm.byte_shards import shard_by_bytes


def test_shares_slots_and_groups(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(400), "own", 5) for i in range(3000)]
    rows += [(10_000 + i, "one text that makes up a third of all bytes " * 4, "hot", 5) for i in range(1700)]
    rows += [(20_000 + i, f"pair {i // 2}", "pair", 5) for i in range(60)] + [(None, None, "odd", 5), (7, None, "odd", 5), (None, "", "odd", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size string, slot int")
    found = shard_by_bytes(table, 8, 0.02).collect()
    assert sorted((str(r.doc_id), str(r.text), r["size"]) for r in found) == sorted((str(a), str(b), c) for a, b, c, _ in rows)
    share = sum(len(t or "") + 1 for _, t, _, _ in rows) / 8
    for shard in range(8):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(len(r.text or "") + 1 for r in own) - share) < 0.05 * share
    pairs = {}
    for r in found:
        if r["size"] == "pair":
            pairs.setdefault(r.text, set()).add(r.shard)
    assert sum(len(s) > 1 for s in pairs.values()) == 0


def test_borders_keep_groups_of_equal_texts_whole(spark):
    rows = [(100 * g + i, f"text of group {g} " * (5 + g % 7)) for g in range(100) for i in range(40)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = {}
    for r in found:
        places.setdefault(r.text, set()).add(r.shard)
    assert all(len(p) == 1 for p in places.values()) and {r.shard for r in found} == set(range(8))
    share, largest = sum(len(t) + 1 for _, t in rows) / 8, 40 * max(len(t) + 1 for _, t in rows)
    for shard in range(8):
        assert abs(sum(len(r.text) + 1 for r in found if r.shard == shard) - share) <= largest


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    assert shard_by_bytes(table).count() == 3
    assert shard_by_bytes(table.limit(0)).count() == 0
