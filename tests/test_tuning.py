"""Bottlenecks, recommended settings and table upkeep on small tables made up for the tests."""

from __future__ import annotations

from runlens.operators.tuning import KRYO, query_bottlenecks, recommended_settings, table_maintenance
from tests.helpers import history, task

GIB = 1024 ** 3


def stage(stage_id: int, run: int, attempt: int = 0, **more) -> dict:
    zero = dict.fromkeys(("jvm_gc_ms", "input_bytes", "shuffle_read_bytes", "shuffle_write_bytes", "memory_spill_bytes", "disk_spill_bytes"), 0)
    return {"app_id": "a", "attempt_id": None, "stage_id": stage_id, "stage_attempt": attempt, "executor_run_ms": run, "num_tasks": 1} | zero | more


def test_bottlenecks_of_shared_and_missing_stages(spark):
    jobs = [{"app_id": "a", "attempt_id": None, "job_id": j, "stage_ids": s} for j, s in ((1, [1, 2]), (2, [2, 3, 99]), (3, [4]))]
    runs = [{"app_id": "a", "attempt_id": None, "execution_id": e, "status": "COMPLETED", "duration_ms": 9, "success_job_ids": ids}
            for e, ids in ((1, [1, 2]), (2, [3]), (3, [77]))]
    stages = [stage(1, 50, jvm_gc_ms=30), stage(2, 100, input_bytes=10, shuffle_read_bytes=30), stage(2, 100, attempt=1), stage(3, 0, memory_spill_bytes=5),
              stage(4, 0)]
    slow = [task("a", None, n, 3, launch=0, finish=1000 if n == 9 else 10) for n in range(10)]
    h = history(spark, run_jobs=jobs + jobs[:1], sql_runs=runs + runs[:1], run_stages=stages + stages[:1], task_attempts=slow)
    found = {r.execution_id: tuple(r[5:]) for r in query_bottlenecks(spark, h).collect()}
    assert found == {1: (4, 250, 0.12, 30, 5, 0, 2, 0, 0.4, ["gc", "shuffle", "skew", "spill", "stragglers"]),
                     2: (1, 0, None, 0, 0, 0, 4, 0, None, []), 3: (0, 0, None, 0, 0, 0, None, None, None, [])}


def test_settings_worth_changing(spark):
    def setting(app: str, key: str, value: str) -> dict:
        return {"app_id": app, "attempt_id": None, "scope": "spark", "key": key, "value": value}
    settings = [setting("a", "spark.executor.memory", "10g"), setting("a", "spark.sql.adaptive.enabled", " FALSE "), setting("a", "spark.speculation", "True"),
                setting("b", "spark.serializer", KRYO), setting("b", "spark.sql.shuffle.partitions", "9"), setting("b", "spark.sql.adaptive.enabled", "true")]
    heaps = [{"app_id": "a", "attempt_id": None, "executor_id": "1", "peak_heap_bytes": GIB + 1}]
    slow = [task("a", None, n, 3, launch=0, finish=1000 if n == 9 else 10) for n in range(10)]
    stages = [stage(1, 1, shuffle_read_bytes=300 * GIB), stage(1, 1, app_id="b", shuffle_read_bytes=GIB), stage(2, 1, app_id="b", shuffle_read_bytes=2 * GIB)]
    h = history(spark, env_properties=settings, run_executors=heaps, task_attempts=slow, run_stages=stages)
    found = {(r.app_id, r.key): (r.current_value, r.recommended_value, r.reason) for r in recommended_settings(spark, h).collect()}
    assert found == {
        ("a", "spark.serializer"): (None, KRYO, "serializer_check"), ("a", "spark.executor.memory"): ("10g", "1229m", "executor_memory"),
        ("a", "spark.sql.adaptive.enabled"): ("FALSE", "true", "aqe_opportunities"), ("a", "spark.sql.adaptive.skewJoin.enabled"): (None, "true", "task_skew"),
        ("a", "spark.sql.shuffle.partitions"): (None, "2400", "shuffle_partition_sizing"),
        ("b", "spark.sql.shuffle.partitions"): ("9", "16", "shuffle_partition_sizing")}


def test_upkeep_per_table(spark):
    def node(n: int, name: str, filters: str = "", **metrics: int) -> dict:
        return {"app_id": "a", "attempt_id": None, "execution_id": n, "phase": "initial", "node_id": 0, "child_pos": 0, "node_name": name, "detail": "",
                "metadata": {"PushedFilters": filters}, "metrics": [(k.replace("_", " "), v) for k, v in metrics.items()]}
    small_read = {"number_of_files_read": 200, "size_of_files_read": 1000}
    nodes = [node(1, "Scan delta  t.d", **small_read), node(2, "Scan delta  t.d", "[day#5 > 1]"), node(3, "Scan parquet  t.p", "[day#5]"),
             node(4, "Write", number_of_written_files=500, written_output=1000), node(5, "Scan orc  t.unknown")]
    layouts = [{"table_name": "t.d", "format": " Delta", "partition_cols": ["day"], "zorder_cols": ["id"]}, {"table_name": "t.i", "format": "ICEBERG"},
               {"table_name": "t.p", "format": "parquet", "partition_cols": [], "zorder_cols": ["day"]}, {"table_name": "t.none", "format": "orc", "zorder_cols": ["x"]}]
    commits = [{"app_id": "a", "attempt_id": None, "execution_id": 4, "node_id": 0, "table_name": "t.i", "operation": "ReplaceData",
                "files_before": 10, "files_replaced": 9, "records_before": 100, "records_changed": 1}]
    found = {r.table_name: tuple(r[1:]) for r in table_maintenance(spark, history(spark, plan_nodes=nodes, table_layouts=layouts, table_commits=commits)).collect()}
    assert found == {"t.d": (" Delta", 2, 1, 1, 0, 0, 0, "OPTIMIZE", 0, True), "t.i": ("ICEBERG", 0, 0, 0, 1, 1, 1, "rewrite_data_files", 0, False),
                     "t.p": ("parquet", 1, 0, 0, 0, 0, 0, None, 1, False), "t.none": ("orc", 0, 0, 0, 0, 0, 0, None, 0, False)}
