"""Distances between sources against a direct count, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from runlens.llm import source_divergence as module
from runlens.llm.source_divergence import share, source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (g, s), c in counts.items() if g == lang}
        own[None] = sum(own.values(), Counter())

        def p(s, t):
            return 1 + 10 ** 9 * (own[s][t] + 2) // (sum(own[s][k] for k in kept) + 2 * len(kept))

        def f(a, b):
            return (a - b) ** 2 // (a + b)
        for s in set(own) - {None}:
            pairs = [(o, sum(f(p(s, t), p(o, t)) for t in kept)) for o in set(own) - {s, None}]
            terms = [(t, f(p(s, t), p(None, t))) for t in kept if own[s][t] and p(s, t) > p(None, t)]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, i + 1) for i, (item, v) in enumerate(found) if part == "pair" or i < top}
    return out


def test_equals_a_direct_count(spark, monkeypatch):
    rng = random.Random(8)
    words = ["the", "The", "of", "Straße", "ÄRGER", "ärger", "x1y", "don't", "名前", "é", "[a]", "a_b", *(f"w{'abcdefgh'[i % 8]}{'q' * (i // 8)}" for i in range(60))]
    rows = []
    for i in range(700):
        source = rng.choice(["big"] * 8 + ["s1", "s2", "s3", None, "é"])
        shift = len(source or "") * 5
        text = " ".join(words[(int(rng.expovariate(0.08)) + shift) % len(words)] for _ in range(rng.randrange(30)))
        rows.append((text, rng.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "silent"), ("", "rare", "one"), ("few words here", "rare", "two"), ("alone", "single", "s")] + [rows[0]] * 20
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(5)
    found = {tuple(r) for r in source_divergence(table).collect()}
    assert found == expected(rows, 10, 10)
    assert source_divergence(table).count() == len(found)


def test_full_blocks_and_long_texts(monkeypatch):
    monkeypatch.setattr(module, "PIECE", 7)
    text = "Some words, längere Wörter und 12 more".encode()
    assert [t for terms in module._pieces(text) for t in terms] == [w.lower().encode() for w in ["Some", "words", "längere", "Wörter", "und", "more"]]
    monkeypatch.setattr(module, "BLOCK", 2)
    batch = pa.record_batch({"text": ["b a b", "a", "c"], "lang": ["x"] * 3, "source": ["s"] * 3})
    runs = [r.to_pylist() for r in module._index(iter([batch]))]
    assert [[(r["term"], r["count"], r["docs"]) for r in run] for run in runs] == [[("a", 1, 1), ("b", 2, 1)], [("a", 1, 1), ("c", 1, 1)], []]


def test_terms_across_batches_are_added_up():
    rng = random.Random(3)
    for _ in range(12):
        terms = sorted({"".join(rng.choice("abcdefghijk") for _ in range(rng.randrange(3, 9))) for _ in range(20_000)})
        rows = pa.table({"lang": ["x"] * len(terms) * 2, "term": np.repeat(terms, 2), "source": ["s"] * len(terms) * 2,
                         "count": [1] * len(terms) * 2, "docs": [1] * len(terms) * 2})
        batches = rows.combine_chunks().to_batches(max_chunksize=999)  # an odd number cuts between a term's rows
        found = [t for b in module._merge(2)(iter(batches)) for t in b["term"].to_pylist()]
        assert sorted(found) == terms


def test_share_of_an_unseen_term_is_not_rounded(spark):
    total = 1_999_999_999  # 2 * 10**9 / total is just above 1
    rows = spark.createDataFrame([(total,), (1_000_000_001,), (666_666_667,)], "total long")
    assert [r[0] for r in rows.select(module._share_of_none(rows["total"])).collect()] == [2, 2, 3]


def test_shares_of_very_large_counts():
    count, total = 4_611_686_018_427_389, 9_000_000_000_000_001
    assert share(np.array([count]), total)[0] == 1 + 10 ** 9 * count // total


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
