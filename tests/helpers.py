"""Build a RunHistory from small in-memory tables for behavioural tests."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from runlens import RunHistory
from runlens.sources.snapshots import SCHEMAS


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table(spark: SparkSession, name: str, rows: list[dict]):
    s = schema(name)
    full = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(full, s)


def history(spark: SparkSession, repartition: dict[str, int] | None = None,
            **tables: list[dict]) -> RunHistory:
    """A history of the given rows; ``repartition`` spreads a table over n partitions."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    for name, n in (repartition or {}).items():
        frames[name] = frames[name].repartition(n)
    return RunHistory(spark, None, frames)


def task(app="a", attempt="1", task_id=0, stage=0, status="SUCCESS", launch=0, finish=100, **metrics):
    base = {"deserialize_ms": 0, "run_ms": finish - launch, "cpu_ns": 0, "result_bytes": 0, "gc_ms": 0,
            "result_serialize_ms": 0, "peak_memory_bytes": 0, "memory_spill_bytes": 0,
            "disk_spill_bytes": 0, "input_bytes": 0, "input_records": 0, "output_bytes": 0,
            "output_records": 0, "shuffle_local_bytes": 0, "shuffle_remote_bytes": 0,
            "shuffle_fetch_wait_ms": 0, "shuffle_records_read": 0, "shuffle_write_bytes": 0,
            "shuffle_write_ns": 0, "shuffle_records_written": 0}
    base.update(metrics)
    order = [f.name for f in schema("task_attempts")["metrics"].dataType.fields]
    return {"app_id": app, "attempt_id": attempt, "task_id": task_id, "stage_id": stage,
            "stage_attempt": 0, "task_index": task_id, "task_attempt": 0, "status": status,
            "executor_id": "1", "host": "h1", "speculative": False, "launch_ms": launch,
            "finish_ms": finish, "getting_result_ms": 0, "peak_heap_bytes": 0,
            "metrics": tuple(base[k] for k in order)}
