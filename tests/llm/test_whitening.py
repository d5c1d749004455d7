"""Whitened vectors against numpy's covariance, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm.whitening import whiten, whitened_embeddings


def vectors(n: int = 600, width: int = 6) -> np.ndarray:
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) * 40
    return np.floor(mixed).astype(np.int64) + 1_000_000


def test_equals_numpy(spark):
    x = vectors()
    odd = [(9001, None), (9002, [1, None, 3, 4, 5, 6]), (9003, []), (9004, [1, 2]), (9005, [1 << 50] * 6)]
    table = spark.createDataFrame([(i, v.tolist(), "kept", 1) for i, v in enumerate(x)] + [(*r, "kept", 1) for r in odd],
                                  "id long, vector array<long>, other string, n int").repartition(5)
    found = whiten(table, 4)
    assert found.columns == ["id", "vector", "other", "n", "deviation", "whitened", "explained", "identity_error"]
    found = sorted(found.collect(), key=lambda r: r.id)
    assert [r.id for r in found] == list(range(len(x))) and {r.n for r in found} == {len(x)}

    covariance = np.cov(x.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in found])
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    np.testing.assert_allclose(found[0].explained, values / np.trace(covariance), rtol=1e-9)
    assert found[0].identity_error < 1e-9
    totals = [int(s) for s in x.sum(axis=0)]
    assert [r.deviation for r in found] == [sum((len(x) * int(v) - s) ** 2 for v, s in zip(row, totals)) for row in x]


def test_large_numbers_stay_exact(spark):
    x = [[(1 << 39) + 3, 7], [(1 << 39) + 1, 1], [-(1 << 39), 5]]
    found = sorted(whiten(spark.createDataFrame([(i, v) for i, v in enumerate(x)], "id int, vector array<long>")).collect(), key=lambda r: r.id)
    sums = [sum(c) for c in zip(*x)]
    want = [sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert [r.deviation for r in found] == [w if w < 1 << 63 else None for w in want]
    assert found[0].explained[0] == pytest.approx(1)


def test_equal_single_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "id int, vector array<long>")
    for rows in (table, table.where("id = 1")):
        assert {(tuple(r.whitened), r.deviation, r.identity_error) for r in whiten(rows).collect()} == {((), 0, 0.0)}
    assert whiten(table.where("id = 3")).count() == 0


def test_scaled_embeddings(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, [float(v) for v in rng.normal(size=3)]) for i in range(50)] + [(60, [float("nan"), 1.0, 1.0]), (61, [float("inf")] * 3), (62, None), (63, [1.0, None, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.agg(F.count_distinct("vec_id"), F.count("whitened"), F.max("component"), F.max("n")).first()[:] == (50, 150, 3, 50)
