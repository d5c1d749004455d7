"""Plan rules, plan comparisons and straggler causes on plans and runs made up for the tests, against values worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from runlens.operators import compare, diagnostics
from runlens.plans import rules
from runlens.sources import sinks
from tests.helpers import history, task

MIB, GIB = 1024 ** 2, 1024 ** 3


def plan(execution: int, phase: str, *nodes: tuple, app: str = "a", attempt: str | None = None) -> list[dict]:
    """Nodes as (name, parent, child position, metrics, detail, filters); a node's id is its place in the list."""
    rows = []
    for n, node in enumerate(nodes):
        name, parent, pos, metrics, detail, filters = (*node, *({}, "", None)[len(node) - 3:])
        rows.append({"app_id": app, "attempt_id": attempt, "execution_id": execution, "phase": phase, "node_id": n, "parent_id": parent, "child_pos": pos, "node_name": name,
                     "detail": detail, "metadata": {"PartitionFilters": filters} if filters else None, "metrics": list(metrics.items())})
    return rows


ROWS, SIZE = "number of output rows", "data size"
# adaptive: of two sort-merge joins one became a broadcast join; the reused exchange hides a join and a scan
ADAPTIVE = (plan(1, "initial", ("SortMergeJoin", None, 0), ("SortMergeJoin", 0, 0), ("Exchange", 1, 0), ("Exchange", 1, 1), ("Exchange", 0, 1), ("Scan parquet  t.day", 2, 0))
            + plan(1, "final", ("AdaptiveSparkPlan", None, 0), ("SortMergeJoin", 0, 0), ("BroadcastHashJoin", 1, 0, {SIZE: 9 * MIB}), ("AQEShuffleRead", 2, 0),
                   ("Exchange", 3, 0, {SIZE: 5}), ("Scan parquet  t.day", 4, 0), ("ReusedExchange", 1, 1), ("Exchange", 6, 0, {SIZE: 30 * GIB}),
                   ("SortMergeJoin", 7, 0), ("Scan parquet  t.day", 8, 0)))
# native: three of five operators, with a transition on each side of a row-based sort
NATIVE = plan(2, "initial", ("VeloxColumnarToRow", None, 0), ("FilterTransformer", 0, 0), ("RowToVeloxColumnar", 1, 0), ("Sort", 2, 0), ("VeloxColumnarToRow", 3, 0),
              ("ProjectExecTransformer", 4, 0), ("ColumnarExchange", 5, 0), ("WholeStageCodegen (1)", 6, 0), ("BatchScanTransformer t.day", 7, 0, {}, "", "[day#1 > 2]"))
CROSS = plan(3, "initial", ("CartesianProduct", None, 0), ("Project", 0, 0), ("Scan csv  t.all", 1, 0, {ROWS: 200_000}), ("Filter", 0, 1, {ROWS: 50_001}),
             ("BroadcastNestedLoopJoin", 3, 0), ("Range", 4, 0, {ROWS: 100_000}), ("Range", 4, 1, {ROWS: 100_000}))
WRITES = plan(4, "initial", ("Write", None, 0, {"number of written files": 200, "written output": 300 * MIB, "number of dynamic part": 40}),
              ("Write", 0, 0, {"number of written files": 100, "written output": 1}), ("Write", 1, 0, {"number of written files": 101, "written output": 303 * MIB}),
              ("Write", 2, 0, {"number of written files": 101, "written output": 0, "number of dynamic part": 0}))
LAYOUTS = [{"table_name": "t.day", "partition_cols": ["day"], "zorder_cols": []}, {"table_name": "t.all", "partition_cols": [], "zorder_cols": []}]
KEY = ("a", "")

EXPECTED = {
    rules.aqe_effectiveness: [(*KEY, 1, 2, 1, 1, 3, 1, 1, True, True)],
    rules.broadcast_candidates: [(*KEY, 1, 1, 9 * MIB, 30 * GIB)],
    rules.native_coverage: [(*KEY, 1, 4, 0, 0.0, False), (*KEY, 2, 8, 3, 0.375, True), (*KEY, 3, 7, 0, 0.0, False), (*KEY, 4, 4, 0, 0.0, False)],
    rules.native_fallbacks: [(*KEY, 2, 3, "Sort")],
    rules.columnar_transitions: [(*KEY, 2, "ColumnarExchange", "WholeStageCodegen (1)", "ProjectExecTransformer", 1), (*KEY, 2, "RowToVeloxColumnar", "Sort", "FilterTransformer", 1),
                                 (*KEY, 2, "VeloxColumnarToRow", "FilterTransformer", None, 1), (*KEY, 2, "VeloxColumnarToRow", "ProjectExecTransformer", "Sort", 1)],
    rules.large_cross_join: [(*KEY, 3, 0, "CartesianProduct", 200_000, 50_001, 10_000_200_000)],
    rules.small_files_written: [(*KEY, 4, 0, 200, 300 * MIB, 1.5 * MIB, 5.0, 3), (*KEY, 4, 3, 101, 0, 0.0, None, 1)],
    rules.full_scan: [(*KEY, 1, 5, "t.day", ["day"])],
}


def found(query, *args) -> list:
    return sorted((tuple(row) for row in query(*args).collect()), key=repr)


@pytest.fixture(scope="module")
def plans(spark):
    nodes = ADAPTIVE + NATIVE + CROSS + WRITES
    return history(spark, plan_nodes=nodes + nodes, table_layouts=LAYOUTS)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_rules(spark, plans, query):
    assert found(query, spark, plans) == sorted(EXPECTED[query], key=repr)


def test_reasons_for_adaptive_execution(spark):
    settings = [{"app_id": app, "attempt_id": None, "scope": "spark", "key": f"spark.sql.adaptive.{key}", "value": value} for app, key, value in (
        ("a", "enabled", " False"), ("b", "enabled", "true"), ("c", "coalescePartitions.enabled", "TRUE "))]
    stages = [{"app_id": app, "attempt_id": None, "stage_id": s, "stage_attempt": 0, "num_tasks": 10, "shuffle_read_bytes": 10 * MIB} for app in "bc" for s in (1, 2)]
    h = history(spark, env_properties=settings, run_stages=stages, plan_nodes=ADAPTIVE)
    assert found(rules.aqe_opportunities, spark, h) == [("a", "", "aqe_off", 1), ("a", "", "small_side_smj", 1), ("b", "", "uncoalesced_small_partitions", 2)]


def test_causes_of_stragglers(spark):
    tasks = [task("a", None, n, 1, finish=10, input_bytes=5, run_ms=10) for n in range(20)]
    slow = [("h1", {"input_bytes": 4, "shuffle_local_bytes": 3, "shuffle_remote_bytes": 4}), ("h1", {"gc_ms": 21, "run_ms": 100}), ("h2", {"gc_ms": 20, "run_ms": 100, "input_bytes": 10})]
    tasks += [task("a", None, 20 + n, 1, finish=51, **({"run_ms": 100} | more)) | {"host": host} for n, (host, more) in enumerate(slow)]
    tasks += [task("a", None, 30, 1, finish=50) | {"host": "h2"}]
    assert found(diagnostics.straggler_causes, spark, history(spark, task_attempts=tasks + tasks)) == [
        ("a", "", "h1", "data_skew", 1), ("a", "", "h1", "gc", 1), ("a", "", "h1", "slow_host", 2), ("a", "", "h2", "unknown", 1)]


@pytest.fixture(scope="module")
def pair(spark):
    """Two runs of one query: the second has one exchange less, and its slowest stage is another one."""
    def both(rows):
        return [r | {"app_id": app, "attempt_id": None} for app in ("old", "new") for r in rows(app)]
    attempts = both(lambda app: [{"app_name": "Bench", "start_ms": 1 if app == "old" else 2, "duration_ms": 100 if app == "old" else 60, "completed": True,
                                  "fetched_at": datetime.datetime(2026, 1, 1)}])
    runs = both(lambda app: [{"execution_id": 7, "description": "Query - q14a", "status": "COMPLETED", "submit_ms": 1, "duration_ms": 50, "success_job_ids": [1], "failed_job_ids": [2]}])
    jobs = both(lambda app: [{"job_id": 1, "stage_ids": [1, 2], "num_tasks": 5}, {"job_id": 2, "stage_ids": [2, 3], "num_tasks": 1}, {"job_id": 3, "stage_ids": [4], "num_tasks": 0}])
    stages = both(lambda app: [{"stage_id": s, "stage_attempt": 0, "executor_run_ms": run, "jvm_gc_ms": 5, "shuffle_read_bytes": s, "shuffle_write_bytes": 10}
                               for s, run in ((1, 20), (2, 20 if app == "old" else 40), (3, 10), (4, 99))])
    nodes = [n for app, names in (("old", ("Exchange", "Exchange", "Scan")), ("new", ("Exchange", "Scan", "ReusedExchange", "Scan")))
             for n in plan(7, "initial", *[(name, k - 1 if k else None, 0) for k, name in enumerate(names)], app=app)]
    tasks = [task("old", None, n, 1, finish=f) for n, f in enumerate((10, 10, 40))]
    return history(spark, app_attempts=attempts, sql_runs=runs, run_jobs=jobs, run_stages=stages, plan_nodes=nodes, task_attempts=tasks)


def test_differences_of_a_pair(spark, pair):
    assert found(compare.plan_diff, spark, pair) == [("old", "new", "q14a", "Exchange", 2, 1)]
    assert found(compare.stage_metric_diff, spark, pair) == [("old", "new", "q14a", 1, 20, 11, 0.25, 4.0, 2, 40, 12, 0.125, None)]
    assert found(compare.compare_summaries, spark, pair) == [("old", "new", "bench", 100, 60, 3, 3, 4, 4, 6, 6, 1, 1)]
    turned = compare.plan_diff(spark, pair, [("new", "old")]).collect()
    assert [tuple(r) for r in turned] == [("new", "old", "q14a", "Exchange", 1, 2)]
    assert [r.baseline_app for r in compare.comparison_advice(spark, pair, [("new", "old")]).select("baseline_app").distinct().collect()] == ["new"]


def test_exported_plans(spark, tmp_path):
    runs = [{"app_id": "a", "attempt_id": None, "execution_id": e, "plan_description": f"plan {e}"} for e in (1, 2)]
    rows = found(sinks.export_plans, spark, history(spark, sql_runs=runs + runs, plan_nodes=ADAPTIVE), str(tmp_path / "out"))
    texts = {(r[2], r[3]): r[4] for r in rows}
    assert len(rows) == 4 and texts[1, "text"] == "plan 1" and texts[2, "text"] == "plan 2" and texts[2, "dot"] is None
    assert "AdaptiveSparkPlan" in texts[1, "dot"] and sorted(p.name for p in (tmp_path / "out").iterdir() if p.is_dir()) == ["app_id=a"]
