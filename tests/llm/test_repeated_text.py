"""Repeated passages against a brute-force scan of every position."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import repeated_text as rt


def brute_force(texts: list[bytes], length: int):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("entries", [20_000, 3])
def test_equals_brute_force(spark, monkeypatch, entries):
    monkeypatch.setattr(rt, "COMMON_ENTRIES", entries)  # three: most shared buckets are common
    monkeypatch.setattr(rt, "REFINE_BYTES", 3000)
    rng = random.Random(entries)

    def fill(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages = [fill(n) for n in (198, 199, 200, 201, 260, 900)]
    texts = [None, "", "short", fill(199), "ha " * 300, "ha " * 90 + fill(50), "x" * 450, fill(3000)]
    for _ in range(40):
        texts.append("".join(fill(rng.randrange(150)) + rng.choice(passages)[rng.randrange(3):] for _ in range(rng.randrange(4))) + fill(rng.randrange(100)))
    texts += [texts[10], texts[10], texts[7][:1500] + "!" + texts[7][1500:]]
    rows = [(i if i != 12 else None, t, "kept", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string, text_id int")
    found = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rt.find_repeats(table).collect())
    expected = brute_force([(t or "").encode() for t in texts], 200)
    assert found == sorted((str(r[0]), *e) for r, e in zip(rows, expected))


def test_bytes_around_a_very_common_passage_are_not_sent():
    text = "".join(random.Random(2).choices("abcdefgh", k=900))
    grams = rt.anchors(np.frombuffer(text.encode(), np.uint8), np.array([0, 900]), 200)[1].view(np.int64)
    for common in (True, False):
        batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text]), pa.array([grams.tolist()]), pa.array([[int(common)] * len(grams)])],
                                           names=["text_id", "text", "gram", "common"])
        assert bool(list(rt._surroundings(200)(iter([batch])))) != common


def test_empty_table(spark):
    assert rt.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
