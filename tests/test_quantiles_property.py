"""Exact quantiles equal a brute-force sort on random inputs (generated values)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runlens.functions import quantiles as module
from runlens.functions.quantiles import exact_quantiles, quantiles_of_columns

QS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


def brute(values, q):
    s = sorted(values)
    return s[min(math.floor(q * len(s)), len(s) - 1)]


groups = st.dictionaries(
    st.sampled_from(["a", "b", "c"]),
    st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12), st.integers(-3, 3)), min_size=1, max_size=60),
    min_size=1)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_matches_sorting(spark, data):
    rows = [(g, v) for g, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r["g"], r["quantile"]): r["value"] for r in exact_quantiles(df, ["g"], "v", QS).collect()}
    want = {}
    for g, vs in data.items():
        present = [v for v in vs if v is not None]
        for q in QS:
            if present:
                want[(g, q)] = brute(present, q)
    assert got == want


def test_several_columns_of_small_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr(module, "SORTED_ROWS", 20)
    data = {"small": [(7 * k % 11, None if k % 3 else k) for k in range(20)], "large": [(k * k % 37, -k) for k in range(50)], "none": [(None, 1)]}
    df = spark.createDataFrame([(g, *v) for g, vs in data.items() for v in vs] + [(None, 1, 1)], "g string, x long, y long")
    got = {(r["g"], f["metric"], f["quantile"]): f["value"] for r in quantiles_of_columns(df, ["g"], ["x", "y"], QS).collect() for f in r["found"]}
    present = {(g, c): [v[i] for v in vs if v[i] is not None] for g, vs in data.items() for i, c in enumerate("xy")}
    assert got == {(*k, q): brute(vs, q) for k, vs in present.items() for q in QS if vs}
