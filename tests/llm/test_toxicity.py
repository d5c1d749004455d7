"""The classifier chain on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from runlens.llm.toxicity import score_toxicity


def make(rng, toxic, spam):
    words = rng.choices([f"plain{i}" for i in range(300)], k=rng.randrange(5, 300))
    for marks, on in (("zorp quux blarg", toxic), ("winbig freecash", spam)):
        if on:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(marks.split()))  # made-up markers
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    truth = [(i, rng.random() < 0.15, rng.random() < 0.3) for i in range(1600)]
    rows = [(i, make(rng, t, s), "x") for i, t, s in truth]
    odd = [(None, None, "x"), (-1, "", "x"), (-2, " \n", "x"), (5, rows[5][1], "x")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, scores string")
    labels = spark.createDataFrame([(i, int(s), int(t)) for i, t, s in truth[:1000]] + [(3, None, 1), (None, 1, 1)],
                                   "doc_id long, spam int, toxic int")
    found = score_toxicity(table, table, labels, ("spam", "toxic")).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    unseen = truth[1000:]
    assert sum(by_id[i].is_toxic == t for i, t, _ in unseen) / len(unseen) > 0.97
    assert sum((by_id[i].scores[0] > 0.5) == s for i, _, s in unseen) / len(unseen) > 0.95
    assert not any(by_id[i].is_toxic for i in (None, -1, -2))
    assert not any(r.is_toxic for r in score_toxicity(table, table, labels.limit(0), ("spam", "toxic")).collect())
    assert score_toxicity(table.limit(0), table, labels, ("spam", "toxic")).count() == 0
