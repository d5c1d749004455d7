"""Compare a Spark result with expected-result SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("app_attempts", "run_jobs", "run_stages", "task_attempts", "run_executors", "sql_runs",
          "plan_nodes", "env_properties", "table_commits", "table_layouts", "log_lines")


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, float):
        return round(v, 9)
    if v is pd.NaT:
        return None
    return v


def rows(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert list(expected.columns) == df.columns, (list(expected.columns), df.columns)
    got = rows([tuple(r) for r in df.collect()])
    want = rows(expected.astype(object).where(expected.notna(), None).itertuples(index=False, name=None))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
