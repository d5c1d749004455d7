"""Near-duplicate vectors against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from runlens.llm import similar_vectors as sv


@pytest.mark.parametrize("shard_rows", [20_000, 150])
def test_equals_full_comparison(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(sv, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(shard_rows)
    base = rng.normal(size=(300, 24))
    near = np.concatenate([np.repeat(base[:1], 150, 0), base[1:60].repeat(3, 0)])
    x = np.concatenate([base, near + rng.normal(size=near.shape) * 0.15])
    labels = rng.integers(0, 2, len(x))
    rows = [(int(i), v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 24, 1), (9004, [float("nan")] * 24, 1), (9005, [None] + [1.0] * 23, 1),
           (9006, x[0].tolist(), None), (9007, [1.0], 1), (None, x[5].tolist(), None)]
    table = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<double>, label int, row string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None]) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    for _ in range(len(x)):
        new = np.minimum(group, np.where(linked, group[None], len(x)).min(axis=1))
        if (new == group).all():
            break
        group = new
    found = sv.similar_vectors(table).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.vec_id: r for r in found}
    assert all(by_id[r[0]].n_links == 0 and by_id[r[0]].component_id == r[0] for r in odd)
    counts = np.array([by_id[i].n_links for i in range(len(x))])
    assert counts.sum() >= 0.98 * linked.sum() and (counts <= linked.sum(axis=1)).all()
    assert [by_id[i].component_id for i in range(len(x))] == group.tolist()
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)


def pairs_among_others(seed: int, count: int = 3000, pairs: int = 60) -> np.ndarray:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, 24))
    x[-pairs:] = x[:pairs] + rng.normal(size=(pairs, 24)) * 0.1
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_audit_widens_a_beam_that_finds_only_the_vector_itself():
    x = pairs_among_others(1)

    class Narrow(sv.Graph):
        def search(self, queries, width):
            ids, sims = super().search(queries, width)
            return ids, np.where((sims < 0.9999) & (width < 100), -np.inf, sims)

    assert sv.audited_beam(Narrow(x), x, 0.93) > 100


def test_graph_search_finds_the_links_of_a_large_label(spark):
    x = pairs_among_others(2)
    assert len(x) >= 16 * sv.BEAM  # fewer are scanned without the graph
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    linked = (x @ x.T >= 0.93) & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: r.n_links for r in sv.similar_vectors(table).collect()}
    assert linked.sum() >= 100 and sum(found.values()) >= 0.99 * linked.sum()
    assert all(n <= linked[i].sum() for i, n in found.items())


def test_empty_table(spark):
    assert sv.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
