"""Behaviour on small hand-built tables: quantiles, links, plan text, display, comparison.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from runlens.functions.formatting import duration_text, size_text, utc_time
from runlens.functions.quantiles import exact_quantiles
from runlens.functions.sizes import memory_bytes
from runlens.operators import compare, diagnostics, links, listings
from runlens.plans import text
from runlens.plans.tree import preorder
from tests.helpers import history, task


def test_median_of_four_is_the_third_value(spark):
    df = spark.createDataFrame([("s", v) for v in (1, 2, 3, 4)], "g string, v long")
    q = {r["quantile"]: r["value"] for r in exact_quantiles(df, ["g"], "v", [0.05, 0.5, 0.95]).collect()}
    assert q == {0.05: 1, 0.5: 3, 0.95: 4}


def test_quantiles_count_repeated_values(spark):
    values = [5] * 10 + [7] * 9 + [100]
    df = spark.createDataFrame([("s", v) for v in values], "g string, v long")
    q = {r["quantile"]: r["value"] for r in exact_quantiles(df, ["g"], "v", [0.5, 0.95]).collect()}
    assert q == {0.5: 7, 0.95: 100}


def test_job_id_union_treats_null_lists_as_empty(spark):
    h = history(spark, sql_runs=[
        {"app_id": "a", "attempt_id": None, "execution_id": 1, "success_job_ids": [1, 2],
         "failed_job_ids": [2, 3], "running_job_ids": [9], "status": "COMPLETED"},
        {"app_id": "a", "attempt_id": None, "execution_id": 2, "success_job_ids": [4],
         "failed_job_ids": None, "running_job_ids": [], "status": "COMPLETED"}])
    got = {r["execution_id"]: r["job_ids"] for r in links.sql_job_ids(spark, h).collect()}
    assert got == {1: [1, 2, 3, 9], 2: [4]}
    assert {r["attempt_id"] for r in links.sql_job_ids(spark, h).collect()} == {""}


def test_sql_jobs_drop_unknown_ids_and_coverage_states(spark):
    jobs = [{"app_id": "a", "attempt_id": "1", "job_id": j, "status": "SUCCEEDED", "stage_ids": []}
            for j in (1, 2, 7, 9)]
    h = history(spark, run_jobs=jobs, sql_runs=[
        {"app_id": "a", "attempt_id": "1", "execution_id": 1, "success_job_ids": [1, 2],
         "failed_job_ids": [2, 3], "running_job_ids": [9]},
        {"app_id": "a", "attempt_id": "1", "execution_id": 2, "success_job_ids": [],
         "failed_job_ids": [], "running_job_ids": []},
        {"app_id": "a", "attempt_id": "1", "execution_id": 3, "success_job_ids": [40],
         "failed_job_ids": None, "running_job_ids": []}])
    assert sorted(r["job_id"] for r in links.sql_jobs(spark, h).where("execution_id = 1").collect()) == [1, 2, 9]
    cov = {r["owner_id"]: r for r in links.link_coverage(spark, h).where("link = 'sql_jobs'").collect()}
    assert (cov[1]["referenced"], cov[1]["found"], cov[1]["state"], cov[1]["missing_ids"]) == (4, 3, "partial", [3])
    assert cov[2]["state"] == "none_referenced"
    assert cov[3]["state"] == "none_found"


PLAN_WITH_SECTIONS = "\n".join([
    "== Physical Plan ==", "AdaptiveSparkPlan (9)", "+- == Initial Plan ==", "   Project (1)",
    "+- == Final Plan ==", "   Project (2)", "      +- == Final Plan == nested"])


def test_plan_sections_and_views(spark):
    h = history(spark, sql_runs=[
        {"app_id": "a", "attempt_id": "1", "execution_id": 1, "plan_description": PLAN_WITH_SECTIONS},
        {"app_id": "a", "attempt_id": "1", "execution_id": 2, "plan_description": "== Physical Plan ==\nScan"},
        {"app_id": "a", "attempt_id": "1", "execution_id": 3, "plan_description": ""}])
    sec = text.plan_sections(spark, h).orderBy("execution_id", "kind").collect()
    assert [(r["kind"], r["ordinal"]) for r in sec] == [("final", 1), ("initial", 1)]
    assert sec[0]["text"].startswith("+- == Final Plan ==") and sec[0]["text"].endswith("nested")
    assert sec[1]["text"] == "+- == Initial Plan ==\n   Project (1)"
    views = {r["execution_id"]: r for r in text.plan_view(spark, h, "initial").collect()}
    assert views[1]["is_adaptive"] and views[1]["section_count"] == 2
    assert views[1]["text"] == "+- == Initial Plan ==\n   Project (1)"
    assert not views[2]["is_adaptive"] and views[2]["text"] == "== Physical Plan ==\nScan"
    assert views[3]["text"] == "" and views[3]["section_count"] == 0


def test_plan_dot_escapes_cuts_and_links(spark):
    long_name = "X" * 97
    h = history(spark, plan_nodes=[
        {"app_id": "a", "attempt_id": "1", "execution_id": 5, "phase": "initial", "node_id": 2,
         "parent_id": None, "child_pos": 0, "node_name": 'Say "hi"', "detail": "", "metrics": []},
        {"app_id": "a", "attempt_id": "1", "execution_id": 5, "phase": "initial", "node_id": 1,
         "parent_id": 2, "child_pos": 0, "node_name": long_name, "detail": "", "metrics": []}])
    dot = text.plan_dot(spark, h).collect()[0]["dot"]
    assert dot.splitlines() == [
        "digraph plan_5 {", f'n1 [label="{"X" * 77}..."];', 'n2 [label="Say \\"hi\\""];',
        "n1 -> n2;", "}"]


def test_display_formats(spark):
    df = spark.createDataFrame([(v,) for v in (None, -1, 0, 500, 1250, 59_999, 120_000, 7_260_000)],
                               "ms long")
    got = [r[0] for r in df.select(duration_text(F.col("ms"))).collect()]
    assert got == ["N/A", "N/A", "0ms", "500ms", "1.3s", "60.0s", "2m 0s", "2h 1m"]
    sizes = spark.createDataFrame([(v,) for v in (None, 512, 1536, 5 * 1024 ** 2, 3 * 1024 ** 3 + 1)],
                                  "b long")
    got = [r[0] for r in sizes.select(size_text(F.col("b"))).collect()]
    assert got == ["N/A", "512 B", "1.5 KB", "5.0 MB", "3.00 GB"]
    t = spark.createDataFrame([(0,), (1796466372739,)], "ms long").select(utc_time(F.col("ms"))).collect()
    assert [r[0] for r in t] == ["N/A", "2026-12-05 10:26:12 UTC"]


def test_memory_settings(spark):
    df = spark.createDataFrame([(v,) for v in ("4g", " 8G", "4096m", "6144", "1t", "2k", "abc", None)],
                               "s string")
    got = [r[0] for r in df.select(memory_bytes(F.col("s"))).collect()]
    gib = 1024 ** 3
    assert got == [4 * gib, 8 * gib, 4 * gib, 6 * gib, 1024 * gib, 2048, None, None]


def test_skew_boundaries(spark):
    # p95/p50 exactly 3 is ok; just above is moderate; p50 of 0 gives a null ratio.
    tasks = []
    for stage, durations in ((1, [100] * 19 + [300]), (2, [100] * 19 + [301]),
                             (3, [0] * 15 + [50] * 5)):
        for i, d in enumerate(durations):
            tasks.append(task(task_id=stage * 100 + i, stage=stage, launch=0, finish=d))
    h = history(spark, task_attempts=tasks + tasks[:3])
    got = {r["stage_id"]: r for r in diagnostics.task_skew(spark, h).collect()}
    assert got[1]["severity"] == "ok" and got[1]["skew_ratio"] == 3.0 and got[1]["n_tasks"] == 20
    assert got[2]["severity"] == "moderate"
    assert got[3]["skew_ratio"] is None and got[3]["severity"] == "ok"


def test_stragglers_use_stage_median(spark):
    tasks = [task(task_id=i, launch=0, finish=100) for i in range(9)]
    tasks.append(task(task_id=9, launch=0, finish=501))
    tasks.append(task(task_id=10, launch=0, finish=500))
    h = history(spark, task_attempts=tasks)
    got = [r["task_id"] for r in diagnostics.stragglers(spark, h).collect()]
    assert got == [9]


def test_gc_share_boundaries(spark):
    rows = [{"app_id": "a", "attempt_id": "1", "executor_id": str(i), "total_duration_ms": 1000,
             "total_gc_ms": gc} for i, gc in enumerate((100, 101, 200, 201))]
    rows.append({"app_id": "a", "attempt_id": "1", "executor_id": "9", "total_duration_ms": 0,
                 "total_gc_ms": 5})
    h = history(spark, run_executors=rows)
    got = {r["executor_id"]: r["severity"] for r in diagnostics.executor_gc_pressure(spark, h).collect()}
    assert got == {"0": "ok", "1": "concern", "2": "concern", "3": "severe"}


def test_redaction(spark):
    h = history(spark, env_properties=[
        {"app_id": "a", "attempt_id": "1", "scope": "spark", "key": k, "value": "v"}
        for k in ("spark.hadoop.fs.s3a.Secret.key", "db.PASSWORD", "api.token", "gcp.credentials",
                  "spark.app.name")])
    got = {r["key"]: r["value"] for r in listings.redacted_properties(spark, h).collect()}
    assert got["spark.app.name"] == "v"
    assert {v for k, v in got.items() if k != "spark.app.name"} == {"*********(redacted)"}


def _attempt(app, name, start, end=None, completed=True):
    return {"app_id": app, "attempt_id": None, "app_name": name, "spark_user": "u", "start_ms": start,
            "end_ms": end if end is not None else -1, "last_updated_ms": start, "completed": completed,
            "spark_version": "4.1.2", "fetched_at": datetime.datetime(2026, 12, 1, tzinfo=datetime.timezone.utc)}


def _sql(app, execution, description, duration):
    return {"app_id": app, "attempt_id": None, "execution_id": execution, "status": "COMPLETED",
            "description": description, "submit_ms": execution, "duration_ms": duration,
            "success_job_ids": [], "running_job_ids": [], "plan_description": ""}


def test_speedups_statuses_and_self_comparison(spark):
    h = history(spark, app_attempts=[_attempt("b", " Bench ", 1), _attempt("c", "bench", 2)],
                sql_runs=[_sql("b", 1, "Query - q67", 72_000), _sql("c", 1, "q67 [i:1]", 85_000),
                          _sql("b", 2, "Delta: Query - q1", 61_000), _sql("c", 2, "Benchmark Q1", 45_000),
                          _sql("b", 3, "q14a", 0), _sql("c", 3, "q14a", 10),
                          _sql("b", 4, "q99", 5)])
    pairs = compare.pair_runs(spark, h).collect()
    assert [(p["baseline_app"], p["candidate_app"], p["app_name"]) for p in pairs] == [("b", "c", "bench")]
    got = {r["query"]: r for r in compare.query_speedups(spark, h).collect()}
    assert got["q67"]["status"] == "regressed" and got["q67"]["speedup"] == pytest.approx(72 / 85)
    assert got["q67"]["regression"] == pytest.approx(85 / 72) and got["q67"]["delta_s"] == 13.0
    assert got["q1"]["status"] == "improved" and got["q1"]["regression"] is None
    assert got["q14a"]["speedup"] is None and got["q14a"]["status"] == "neutral"
    assert got["q99"]["status"] == "only_baseline"
    same = compare.query_speedups(spark, h, spark.createDataFrame([("b", "b")], "baseline_app string, candidate_app string"))
    assert {r["status"] for r in same.collect()} == {"neutral"}


def test_preorder_with_unordered_ids():
    nodes = pd.DataFrame({"node_id": [0, 5, 1, 2, 3], "parent_id": [None, 0, 0, 1, 1],
                          "child_pos": [0, 0, 1, 0, 1],
                          "node_name": ["Root", "ReusedExchange", "Join", "A", "B"]})
    out = preorder(nodes).set_index("node_id")
    assert out.loc[0, "pre"] == 0 and out.loc[5, "pre"] == 1 and out.loc[1, "pre"] == 2
    assert out.loc[0, "last"] == 4 and out.loc[1, "last"] == 4 and out.loc[5, "last"] == 1
    assert bool(out.loc[5, "reused"]) and not bool(out.loc[1, "reused"])


def test_scorecard_bands_at_their_edges(spark):
    from runlens.operators.findings import grade
    cases = [("gc_share", 0.05, "ok"), ("gc_share", 0.0501, "warning"), ("gc_share", 0.15, "warning"),
             ("gc_share", 0.1501, "critical"), ("partition_mb", 64.0, "ok"), ("partition_mb", 63.9, "warning"),
             ("partition_mb", 16.0, "warning"), ("partition_mb", 15.9, "critical"),
             ("partition_mb", 1024.0, "warning"), ("partition_mb", 1024.1, "critical"),
             ("executor_memory_use", 0.7, "ok"), ("executor_memory_use", 0.95, "warning"),
             ("executor_memory_use", 0.951, "critical"), ("executor_memory_use", 0.5, "warning"),
             ("executor_memory_use", 0.49, "critical"), ("mean_file_mb", 64.0, "ok"),
             ("mean_file_mb", 3.0, "warning"), ("mean_file_mb", 2.9, "critical"),
             ("memory_spill_share", 0.0, "ok"), ("memory_spill_share", 0.01, "warning"),
             ("files_replaced_share", 0.61, "critical")]
    df = spark.createDataFrame([(m, v) for m, v, _ in cases], "metric string, value double")
    got = [r[0] for r in df.select(grade(F.col("metric"), F.col("value"))).collect()]
    assert got == [g for _, _, g in cases]


def test_comparison_advice_cases(spark):
    h = history(spark, app_attempts=[_attempt("b", "bench", 1), _attempt("c", "bench", 2)],
                sql_runs=[_sql("b", 1, "q1", 100), _sql("c", 1, "q1", 200),
                          _sql("b", 2, "q2", 300), _sql("c", 2, "q2", 100)],
                env_properties=[{"app_id": "c", "attempt_id": None, "scope": "spark",
                                 "key": "spark.sql.shuffle.partitions", "value": "10"}])
    cases = {r["case"] for r in compare.comparison_advice(spark, h).collect()}
    assert cases == {"mixed_result", "config_change"}


def test_repartitioning_and_equal_ids_across_applications(spark):
    # Two applications reuse the same stage and task ids; their rows must never mix.
    tasks = [task(app=app, task_id=i, stage=1, launch=0, finish=(i + 1) * scale)
             for app, scale in (("a", 10), ("b", 1000)) for i in range(10)]
    h = history(spark, task_attempts=tasks)
    base = {(r["app_id"], r["p50_ms"]) for r in diagnostics.task_skew(spark, h).collect()}
    assert base == {("a", 60), ("b", 6000)}
    moved = history(spark, task_attempts=tasks,
                    repartition={"task_attempts": 7})
    assert {(r["app_id"], r["p50_ms"]) for r in diagnostics.task_skew(spark, moved).collect()} == base


def test_release_removes_only_stored_folders(spark):
    import os
    h = history(spark, task_attempts=[task(task_id=1)])
    h.table("task_attempts").count()
    path = h.stored_path("table_task_attempts")
    local = path.replace("file:", "")
    assert os.path.isdir(local)
    h.release()
    assert not os.path.exists(local)


def test_query_run_policies(spark):
    runs = [_sql("b", 1, "Query - q5", 300), _sql("b", 2, "q5 [i:2]", 100), _sql("b", 3, "Q5 again", 100),
            {**_sql("b", 4, "q5 [i:4]", 50), "status": "FAILED"}, _sql("b", 5, "no query here", 1)]
    h = history(spark, app_attempts=[_attempt("b", "bench", 1)], sql_runs=runs)
    first = compare.query_runs(spark, h).collect()
    assert [(r["query"], r["execution_id"], r["duration_ms"], r["n_runs"]) for r in first] == [("q5", 1, 300, 4)]
    fastest = compare.query_runs(spark, h, policy="fastest").collect()
    assert [(r["execution_id"], r["duration_ms"]) for r in fastest] == [(2, 100)]


def test_list_applications_filters_and_limit(spark):
    rows = [_attempt("a", "x", 100, end=200), _attempt("b", "y", 300, completed=False),
            {**_attempt("c", "z", 50, end=60), "attempt_id": "1"},
            {**_attempt("c", "z", 500, end=900), "attempt_id": "2"}]
    h = history(spark, app_attempts=rows)

    def ids(**kw):
        return [r["app_id"] for r in listings.list_applications(spark, h, **kw).collect()]
    assert ids() == ["b", "c", "a"]
    assert ids(status="completed") == ["c", "a"]
    assert ids(status="running") == ["b"]
    assert ids(min_start=40, max_start=70) == ["c"]
    assert ids(min_end=150, max_end=250) == ["a"]
    assert ids(limit=2) == ["b", "c"]
    c = [r for r in listings.list_applications(spark, h).collect() if r["app_id"] == "c"][0]
    assert (c["n_attempts"], c["start_ms"], c["status"]) == (2, 500, "COMPLETED")


def test_top_changes_order_and_n(spark):
    base = [(1, 100, 300), (2, 100, 500), (3, 100, 200), (4, 900, 100), (5, 500, 100), (6, 100, 100)]
    sql = [s for q, b, c in base for s in (_sql("b", q, f"q{q}", b), _sql("c", q, f"q{q}", c))]
    h = history(spark, app_attempts=[_attempt("b", "bench", 1), _attempt("c", "bench", 2)], sql_runs=sql)
    got = [(r["kind"], r["rank"], r["query"]) for r in compare.top_changes(spark, h, n=2).orderBy("kind", "rank").collect()]
    assert got == [("improvement", 1, "q4"), ("improvement", 2, "q5"), ("regression", 1, "q2"),
                   ("regression", 2, "q1")]


def test_task_page_sorts_and_offset(spark):
    runs = {1: 50, 2: 10, 3: 30, 4: 10}
    tasks = [task(task_id=t, stage=1, launch=0, finish=r) for t, r in runs.items()]
    tasks.append({**task(task_id=5, stage=1), "status": "RUNNING", "metrics": None})
    h = history(spark, task_attempts=tasks + tasks[:1])

    def page(**kw):
        return [r["task_id"] for r in listings.list_tasks(spark, h, **kw).orderBy("rank").collect()]
    assert page() == [1, 3, 2, 4, 5]
    assert page(sort="runtime") == [2, 4, 3, 1, 5]
    assert page(sort="ID", offset=1, length=2) == [2, 3]


def test_performance_report_sections(spark):
    import tempfile
    from runlens.operators import reports
    stage = {"app_id": "b", "attempt_id": None, "stage_id": 2, "stage_attempt": 0, "status": "COMPLETE",
             "num_tasks": 1, "executor_run_ms": 10, "jvm_gc_ms": 0, "input_bytes": 0, "output_bytes": 0,
             "shuffle_read_bytes": 0, "shuffle_write_bytes": 0, "memory_spill_bytes": 5, "disk_spill_bytes": 7}
    h = history(spark, app_attempts=[{**_attempt("b", "bench", 1, end=61_000), "duration_ms": 60_000}],
                run_stages=[stage],
                sql_runs=[_sql("b", 1, "q3", 1500)],
                env_properties=[{"app_id": "b", "attempt_id": None, "scope": "spark",
                                 "key": "spark.sql.shuffle.partitions", "value": "64"}])
    report = reports.performance_report(spark, h, out=tempfile.mkdtemp(prefix="runlens-report-") + "/r")
    text = report.collect()[0]["report"]
    for heading in ("# Performance report: bench", "## Overview", "## Findings", "## Performance settings",
                    "## Queries", "## Recommendations"):
        assert heading in text
    assert "- [high] spill 2.0: memory spill 5 B, disk spill 7 B" in text
    assert "`spark.sql.shuffle.partitions` = `64`" in text and "| q3 | 1 | 1.5s | 1 |" in text
    assert "duration 1m 0s" in text


def test_comparison_report_sections(spark):
    import tempfile
    from runlens.operators import reports
    h = history(spark, app_attempts=[_attempt("b", "bench", 1), _attempt("c", "bench", 2)],
                sql_runs=[_sql("b", 1, "q1", 72_000), _sql("c", 1, "q1", 85_000)],
                env_properties=[{"app_id": "c", "attempt_id": None, "scope": "spark",
                                 "key": "spark.serializer", "value": "x.KryoSerializer"}])
    out = tempfile.mkdtemp(prefix="runlens-compare-") + "/r"
    rows = reports.compare_benchmark_runs(spark, h, out=out).collect()
    assert [(r["baseline_app"], r["candidate_app"]) for r in rows] == [("b", "c")]
    text = rows[0]["report"]
    assert text.startswith("# Run comparison: bench")
    assert "- regression 1: q1 (+13.0 s, speedup 0.85)" in text
    assert "- `spark.serializer`: unset → x.KryoSerializer (added)" in text
    assert "- overall_regression:" in text and "- config_change:" in text


def test_health_scorecard_measures(spark):
    from runlens.operators import findings
    stage = {"app_id": "a", "attempt_id": "1", "stage_id": 1, "stage_attempt": 0, "status": "COMPLETE",
             "num_tasks": 4, "executor_run_ms": 1000, "jvm_gc_ms": 200, "input_bytes": 100, "output_bytes": 0,
             "shuffle_read_bytes": 200 * 1024 ** 2, "shuffle_write_bytes": 0, "memory_spill_bytes": 0,
             "disk_spill_bytes": 0}
    h = history(spark, run_stages=[stage], run_executors=[
        {"app_id": "a", "attempt_id": "1", "executor_id": "driver", "peak_heap_bytes": 85, "max_heap_bytes": 100}])
    got = {r["metric"]: (round(r["value"], 6), r["grade"]) for r in findings.health_scorecard(spark, h).collect()}
    assert got["gc_share"] == (0.2, "critical")
    assert got["memory_spill_share"] == (0.0, "ok")
    assert got["partition_mb"] == (50.0, "warning")
    assert got["driver_heap_use"] == (0.85, "warning")
    assert "files_replaced_share" not in got


def test_ranked_findings_order(spark):
    from runlens.operators import findings

    def stage(stage_id, **v):
        row = {"app_id": "a", "attempt_id": "1", "stage_id": stage_id, "stage_attempt": 0, "status": "COMPLETE",
               "num_tasks": 1, "executor_run_ms": 10, "jvm_gc_ms": 0, "input_bytes": 100, "output_bytes": 0,
               "shuffle_read_bytes": 0, "shuffle_write_bytes": 0, "memory_spill_bytes": 0, "disk_spill_bytes": 0}
        row.update(v)
        return row
    h = history(spark, run_stages=[stage(1, disk_spill_bytes=5), stage(2, memory_spill_bytes=5),
                                   stage(3, shuffle_write_bytes=500)],
                env_properties=[{"app_id": "a", "attempt_id": "1", "scope": "spark", "key": "spark.app.name",
                                 "value": "x"}])
    rows = sorted(findings.ranked_findings(spark, h).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = {"high": 0, "medium": 1, "low": 2}
    assert [order[r["severity"]] for r in rows] == sorted(order[r["severity"]] for r in rows)
    assert (rows[0]["rule"], rows[0]["entity_id"]) == ("spill", "1.0")
    assert {r["rule"] for r in rows} >= {"spill", "shuffle_overhead", "serializer_check"}
