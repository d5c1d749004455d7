"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import similar_texts as st


def shingles(text: str | None, width: int) -> frozenset:
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if 0 < len(words) < width:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def brute_force(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    group = {d: d for d, _ in rows}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = group[rows[i][0]], group[rows[j][0]]
                group = {k: min(x, y) if v in (x, y) else v for k, v in group.items()}
    return {(d, len(s), group[d]) for (d, _), s in zip(rows, sets)}


def edited_texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO"),
                                          (905, "two one"), (906, "x"), (907, "a b a b a b a b a b")]
    passage = rng.choices(vocabulary, k=30)
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([9, 40, 120, 400]))
        for copy in range(rng.choice([1, 3, 9])):
            new = list(words)
            for _ in range(rng.choice([0, 1, 2, len(words) // 60])):
                new[rng.randrange(len(new))] = rng.choice(vocabulary)
            rows.append((base * 20 + copy, " ".join(new + (passage if base % 3 == 0 else []))))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width,percent,block", [(4, 85, 2_000_000), (5, 80, 900)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(st, "BLOCK_SHINGLES", block)  # small blocks: large buckets are cut
    monkeypatch.setattr(st, "BLOCK_BYTES", 8 * block)
    rows = edited_texts(width)
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, key string, n_shingles int")
    found = st.similar_texts(table, width, percent).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == brute_force(rows, width, percent)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert st.similar_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "same words in all of these"), (3, "same words in all of these"), (None, "same words in all of these"),
            (5, "same words in all of these"), (None, "nothing alike"), (8, None)]
    found = st.similar_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3), (5, 3), (8, 8)]


def test_a_long_text_in_a_bucket_does_not_make_unlike_texts_candidates():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in [150] * 20 + [40_000]]
    sets.append(np.append(sets[0][:-4], rng.integers(0, 1 << 63, 4).astype(np.uint64)))  # like the first
    n = len(sets)
    keys = [[7, *(100 * k + i for i in range(1, st.KEYS))] for k in range(n)]
    bucket = pa.RecordBatch.from_pydict({
        "bucket": [7] * n, "low": [0] * n, "high": [0] * n, "side": [0] * n, "class_id": range(n), "set_a": [0] * n,
        "team": range(n), "n_shingles": [len(s) for s in sets], "bitmap": [st.bitmap(s) for s in sets], "keys": keys})
    found = pa.Table.from_batches(st._search_buckets(85)(iter([bucket])))
    assert [sorted((r["a"], r["b"])) for r in found.to_pylist()] == [[0, n - 1]]


def test_work_on_a_large_group_grows_with_its_members_not_with_their_pairs(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    base = rng.choices(vocabulary, k=150)
    rows = [(0, " ".join(base))]
    for copy in range(1, 150):
        new = list(base)
        for place in rng.sample(range(150), 2):
            new[place] = rng.choice(vocabulary)
        rows.append((copy, " ".join(new)))
    linked, components = [], st.connected_components

    def counted(links):
        linked.append(links.count())
        return components(links)

    monkeypatch.setattr(st, "connected_components", counted)
    found = st.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 4, 85)
    assert max(linked) <= 2 * len(rows)


def test_texts_alike_that_no_leader_joined_do_not_leave_their_bucket_as_pairs(spark, monkeypatch):
    words = [f"w{i}" for i in range(300)]
    rows = [(copy, " ".join([*words, f"end{copy}"])) for copy in range(150)]
    stored, materialize = [], st.materialize

    def counted(table, name):
        stored.append((table := materialize(table, name)).count())
        return table

    monkeypatch.setattr(st, "LEADING", st.KEYS + 1)  # no text is compared with a leader
    monkeypatch.setattr(st, "materialize", counted)
    found = st.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.component_id for r in found} == {0}
    assert max(stored) <= st.KEYS * len(rows)
