"""The byte model: probabilities that sum to one, and scores against a plain trie."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runlens.llm.context_trie import ORDER, score_texts


def symbols(text: str | None) -> bytes:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return b"".join(re.sub(rb"[A-Z]", lambda m: m[0].lower(), w.encode()) + b" " for w in words) + b"\n"


class Trie:
    """The model written out for one context at a time."""

    def __init__(self, texts):
        self.counts = [defaultdict(Counter) for _ in range(ORDER + 1)]
        for text in texts:
            padded = b"\n" * ORDER + symbols(text)
            for i in range(ORDER, len(padded)):
                self.counts[ORDER][padded[i - ORDER:i]][padded[i]] += 1
        for k in range(ORDER - 1, -1, -1):
            for context, after in self.counts[k + 1].items():
                for byte in after:
                    self.counts[k][context[1:]][byte] += 1

    def probability(self, context: bytes, byte: int) -> float:
        result, excluded = 1.0, set()
        for k in range(ORDER, -1, -1):
            after = {b: n for b, n in self.counts[k].get(context[ORDER - k:], {}).items() if b not in excluded}
            if not after:
                continue
            total = sum(after.values()) + len(after)
            if byte in after:
                return result * after[byte] / total
            result *= len(after) / total
            excluded |= set(after)
        return result / (256 - len(excluded))

    def score(self, text) -> float:
        padded = b"\n" * ORDER + symbols(text)
        return sum(math.log10(self.probability(padded[i - ORDER:i], padded[i])) for i in range(ORDER, len(padded)))


def test_scores_equal_a_plain_trie(spark):
    rng = random.Random(2)
    words = "the cat Sat on a mat éa ñu the-end x".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " \n ", "  two  spaces\t\n", "unseen QZ bytes ☃", texts[0], texts[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trained = F.col("doc_id") % 3 != 0
    learned = [t for i, t in enumerate(texts) if i % 3]
    trie = Trie(learned)
    assert sum(trie.probability(b"\n" * ORDER, b) for b in range(256)) == pytest.approx(1)
    lower = [re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(lower) if i % 3 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    found = {r.row: r for r in score_texts(table, trained, F.col("doc_id")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert r.score == pytest.approx(trie.score(text)), text
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(lower[i]), sum(w in counts for w in lower[i]), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in lower[i]))


def test_no_rows_and_no_training_texts(spark):
    table = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert score_texts(table.limit(0), F.lit(True), F.col("doc_id")).count() == 0
    assert score_texts(table, F.lit(False), F.col("doc_id")).first().score == pytest.approx(-4 * math.log10(256))
