"""Rule thresholds at their boundaries; all rows are made up for the tests."""

from __future__ import annotations

from runlens.operators import diagnostics
from runlens.plans import rules
from tests.helpers import history, task

GIB = 1024 ** 3
MIB = 1024 ** 2


def _stage(stage_id, **values):
    row = {"app_id": "a", "attempt_id": "1", "stage_id": stage_id, "stage_attempt": 0, "status": "COMPLETE",
           "num_tasks": 1, "executor_run_ms": 10, "jvm_gc_ms": 0, "input_bytes": 0, "output_bytes": 0,
           "shuffle_read_bytes": 0, "shuffle_write_bytes": 0, "memory_spill_bytes": 0, "disk_spill_bytes": 0}
    row.update(values)
    return row


def test_shuffle_overhead_is_strictly_above_twice_the_input(spark):
    h = history(spark, run_stages=[_stage(1, input_bytes=100, shuffle_read_bytes=150, shuffle_write_bytes=50),
                                   _stage(2, input_bytes=100, shuffle_read_bytes=150, shuffle_write_bytes=51),
                                   _stage(3, input_bytes=0, shuffle_write_bytes=5)])
    got = {r["stage_id"]: (r["flagged"], r["no_input_shuffle"], r["ratio"])
           for r in diagnostics.shuffle_overhead(spark, h).collect()}
    assert got == {1: (False, False, 2.0), 2: (True, False, 2.01), 3: (False, True, None)}


def test_spill_needs_a_positive_spill(spark):
    h = history(spark, run_stages=[_stage(1), _stage(2, memory_spill_bytes=1), _stage(3, disk_spill_bytes=1)])
    got = {r["stage_id"]: r["severity"] for r in diagnostics.spill(spark, h).collect()}
    assert got == {2: "pressure", 3: "severe"}


def test_large_partition_is_strictly_above_five_gib(spark):
    h = history(spark, task_attempts=[task(task_id=1, stage=1, input_bytes=5 * GIB),
                                      task(task_id=2, stage=2, shuffle_write_bytes=5 * GIB + 1)])
    got = {r["stage_id"]: r["kind"] for r in diagnostics.large_partition(spark, h).collect()}
    assert got == {2: "shuffle_write"}


def test_driver_heap_is_strictly_above_95_percent(spark):
    rows = [{"app_id": app, "attempt_id": "1", "executor_id": "driver", "peak_heap_bytes": peak,
             "max_heap_bytes": 100} for app, peak in (("a", 95), ("b", 96), ("c", 0))]
    h = history(spark, run_executors=rows)
    got = {r["app_id"]: r["flagged"] for r in diagnostics.driver_memory(spark, h).collect()}
    assert got == {"a": False, "b": True}


def test_partition_sizing_bands(spark):
    h = history(spark, run_stages=[_stage(1, shuffle_read_bytes=256 * MIB), _stage(2, shuffle_read_bytes=256 * MIB + 1),
                                   _stage(3, shuffle_read_bytes=16 * MIB), _stage(4, shuffle_read_bytes=16 * MIB - 1)])
    got = {r["stage_id"]: (r["sizing"], r["suggested"], r["configured"])
           for r in diagnostics.shuffle_partition_sizing(spark, h).collect()}
    assert got == {1: ("ok", 2, "200"), 2: ("too_few", 3, "200"), 3: ("ok", 1, "200"), 4: ("too_many", 1, "200")}


def _scan(node_id, files, size):
    return {"app_id": "a", "attempt_id": "1", "execution_id": 1, "phase": "initial", "node_id": node_id,
            "parent_id": None if node_id == 0 else 0, "child_pos": node_id, "node_name": "Scan parquet t",
            "detail": "Scan", "metrics": [{"name": "number of files read", "value": files},
                                          {"name": "size of files read", "value": size}]}


def test_small_files_need_more_than_100_files_under_3_mib(spark):
    h = history(spark, plan_nodes=[_scan(0, 100, 100), _scan(1, 101, 101 * 3 * MIB),
                                   _scan(2, 101, 101 * 3 * MIB - 1)])
    got = [r["node_id"] for r in rules.small_files_read(spark, h).collect()]
    assert got == [2]


def _env(app, **settings):
    return [{"app_id": app, "attempt_id": "1", "scope": "spark", "key": k, "value": v} for k, v in settings.items()]


def test_memory_per_core_bands(spark):
    env = (_env("a", **{"spark.executor.memory": "16g", "spark.executor.cores": "4"})
           + _env("b", **{"spark.executor.memory": "15g", "spark.executor.cores": "4"})
           + _env("c", **{"spark.executor.memory": "65g", "spark.executor.cores": "4",
                          "spark.executor.instances": "2"}))
    h = history(spark, env_properties=env)
    got = {r["app_id"]: (r["verdict"], r["total_memory_gb"]) for r in diagnostics.executor_sizing(spark, h).collect()}
    assert got == {"a": ("ok", None), "b": ("pressure", None), "c": ("waste", 130.0)}


def test_executor_heap_use_bands(spark):
    env = [row for app in "abcd" for row in _env(app, **{"spark.executor.memory": "100m"})]
    peaks = {"a": 70 * MIB, "b": 70 * MIB - 1, "c": 95 * MIB, "d": 95 * MIB + 1}
    ex = [{"app_id": app, "attempt_id": "1", "executor_id": "1", "peak_heap_bytes": p} for app, p in peaks.items()]
    h = history(spark, env_properties=env, run_executors=ex)
    got = {r["app_id"]: (r["verdict"], r["suggested_bytes"]) for r in diagnostics.executor_memory(spark, h).collect()}
    assert got == {"a": ("ok", None), "b": ("over", -(-(70 * MIB - 1) * 12 // 10)), "c": ("ok", None),
                   "d": ("under", 120 * MIB)}


def test_idle_core_share_is_strictly_above_half(spark):
    ex = [{"app_id": app, "attempt_id": "1", "executor_id": "1", "total_cores": 2, "add_ms": 0, "remove_ms": 100,
           "total_duration_ms": busy} for app, busy in (("a", 100), ("b", 99))]
    h = history(spark, run_executors=ex)
    got = {r["app_id"]: (r["idle_rate"], r["flagged"]) for r in diagnostics.wasted_cores(spark, h).collect()}
    assert got["a"] == (0.5, False) and got["b"][1] is True


def _commit(node_id, op, before, replaced, records, changed):
    return {"app_id": "a", "attempt_id": "1", "execution_id": 1, "node_id": node_id, "table_name": "t",
            "operation": op, "files_before": before, "files_replaced": replaced, "records_before": records,
            "records_changed": changed}


def test_table_commit_shares(spark):
    h = history(spark, table_commits=[_commit(1, "ReplaceData", 10, 3, 10, 1), _commit(2, "ReplaceData", 10, 4, 10, 2),
                                      _commit(3, "ReplaceData", 10, 4, 10, 3), _commit(4, "delete", 10, 6, 10, 1),
                                      _commit(5, "merge", 10, 7, None, None)])
    assert [r["node_id"] for r in diagnostics.inefficient_replace(spark, h).collect()] == [2]
    assert [r["node_id"] for r in diagnostics.bulk_replace(spark, h).collect()] == [5]


def test_broadcast_size_and_filter_length_are_strict(spark):
    def node(node_id, name, detail, metrics):
        return {"app_id": "a", "attempt_id": "1", "execution_id": 1, "phase": "initial", "node_id": node_id,
                "parent_id": None if node_id == 0 else 0, "child_pos": node_id, "node_name": name,
                "detail": detail, "metrics": metrics}
    h = history(spark, plan_nodes=[
        node(0, "BroadcastExchange", "x", [{"name": "data size", "value": GIB}]),
        node(1, "BroadcastExchange", "x", [{"name": "data size", "value": GIB + 1}]),
        node(2, "Filter", "Filter " + "c" * 1000, []), node(3, "Filter", "Filter " + "c" * 1001, [])])
    assert [r["node_id"] for r in rules.broadcast_too_large(spark, h).collect()] == [1]
    assert [r["node_id"] for r in rules.long_filter(spark, h).collect()] == [3]
