"""Run-history snapshot tables.

A run-history service is captured periodically; each capture of an entity is
one row.  The tables are read with fixed schemas (never inferred), attempt ids
are normalised, and rows that the capture process repeats exactly are removed
where the table can carry them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT, partitions_for, with_attempt_key

_METRICS = ", ".join(
    f"{m}: bigint"
    for m in (
        "deserialize_ms", "run_ms", "cpu_ns", "result_bytes", "gc_ms",
        "result_serialize_ms", "peak_memory_bytes", "memory_spill_bytes",
        "disk_spill_bytes", "input_bytes", "input_records", "output_bytes",
        "output_records", "shuffle_local_bytes", "shuffle_remote_bytes",
        "shuffle_fetch_wait_ms", "shuffle_records_read", "shuffle_write_bytes",
        "shuffle_write_ns", "shuffle_records_written",
    )
)

# Fixed schemas of the captured tables, as Spark DDL.
SCHEMAS = {
    "app_attempts": (
        "app_id string, attempt_id string, app_name string, spark_user string, "
        "start_ms bigint, end_ms bigint, last_updated_ms bigint, duration_ms bigint, "
        "completed boolean, spark_version string, log_source string, fetched_at timestamp"
    ),
    "run_jobs": (
        "app_id string, attempt_id string, job_id int, name string, description string, "
        "job_group string, execution_id bigint, status string, submit_ms bigint, "
        "complete_ms bigint, stage_ids array<int>, num_tasks int, num_active_tasks int, "
        "num_completed_tasks int, num_skipped_tasks int, num_failed_tasks int, "
        "num_killed_tasks int, num_active_stages int, num_completed_stages int, "
        "num_skipped_stages int, num_failed_stages int, fetched_at timestamp"
    ),
    "run_stages": (
        "app_id string, attempt_id string, stage_id int, stage_attempt int, name string, "
        "status string, submit_ms bigint, complete_ms bigint, num_tasks int, "
        "num_active_tasks int, num_complete_tasks int, num_failed_tasks int, "
        "num_killed_tasks int, executor_run_ms bigint, jvm_gc_ms bigint, input_bytes bigint, "
        "output_bytes bigint, shuffle_read_bytes bigint, shuffle_write_bytes bigint, "
        "memory_spill_bytes bigint, disk_spill_bytes bigint, failure_reason string, "
        "fetched_at timestamp"
    ),
    "task_attempts": (
        "app_id string, attempt_id string, task_id bigint, stage_id int, stage_attempt int, "
        "task_index int, task_attempt int, status string, executor_id string, host string, "
        "speculative boolean, locality string, launch_ms bigint, finish_ms bigint, "
        "getting_result_ms bigint, peak_heap_bytes bigint, error_message string, "
        f"metrics struct<{_METRICS}>"
    ),
    "run_executors": (
        "app_id string, attempt_id string, executor_id string, host_port string, "
        "is_active boolean, total_cores int, max_tasks int, add_ms bigint, remove_ms bigint, "
        "remove_reason string, active_tasks int, failed_tasks int, completed_tasks int, "
        "total_tasks int, total_duration_ms bigint, total_gc_ms bigint, "
        "total_input_bytes bigint, total_shuffle_read_bytes bigint, "
        "total_shuffle_write_bytes bigint, memory_used bigint, max_memory bigint, "
        "disk_used bigint, peak_heap_bytes bigint, max_heap_bytes bigint, "
        "log_urls map<string,string>, fetched_at timestamp"
    ),
    "sql_runs": (
        "app_id string, attempt_id string, execution_id bigint, root_execution_id bigint, "
        "status string, description string, submit_ms bigint, duration_ms bigint, "
        "success_job_ids array<int>, failed_job_ids array<int>, running_job_ids array<int>, "
        "error_message string, plan_description string, fetched_at timestamp"
    ),
    "plan_nodes": (
        "app_id string, attempt_id string, execution_id bigint, phase string, node_id int, "
        "parent_id int, child_pos int, node_name string, detail string, "
        "metadata map<string,string>, metrics array<struct<name: string, value: bigint>>"
    ),
    "env_properties": "app_id string, attempt_id string, scope string, key string, value string",
    "table_commits": (
        "app_id string, attempt_id string, execution_id bigint, node_id int, "
        "table_name string, operation string, files_before bigint, files_replaced bigint, "
        "records_before bigint, records_changed bigint, committed_at timestamp"
    ),
    "table_layouts": (
        "table_name string, partition_cols array<string>, cluster_cols array<string>, "
        "zorder_cols array<string>, format string"
    ),
    "log_lines": "log_path string, line_no bigint, line string",
}

# Entity key of each captured table.  Rows equal on the key are exact copies
# made by the capture process; those of the tables in REPEATS are removed when a
# table is first used.  Captures of an attempt are reduced to the latest one instead.
KEYS = {
    "app_attempts": ATTEMPT + ["fetched_at"],
    "run_jobs": ATTEMPT + ["job_id"],
    "run_stages": ATTEMPT + ["stage_id", "stage_attempt"],
    "task_attempts": ATTEMPT + ["task_id"],
    "run_executors": ATTEMPT + ["executor_id"],
    "sql_runs": ATTEMPT + ["execution_id"],
    "plan_nodes": ATTEMPT + ["execution_id", "phase", "node_id"],
    "env_properties": ATTEMPT + ["scope", "key"],
    "table_commits": ATTEMPT + ["execution_id", "node_id"],
    "table_layouts": ["table_name"],
    "log_lines": ["log_path", "line_no"],
}
REPEATS = set(KEYS) - {"app_attempts", "log_lines"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one captured table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Attempt key '' for null, exact repeats removed where the table has them."""
    if "attempt_id" in df.columns:
        df = with_attempt_key(df)
    return one_row_per_key(df, KEYS[name]) if name in REPEATS else df


#: Tasks with consecutive ids that are stored together.
NEAR_TASKS = 1024


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Remove rows that repeat a key.

    Whole rows have to be sorted for this.  They are dealt out by key first, so each is
    sorted once, and not in its input file, too.  A larger table gets more partitions, not
    larger ones, so that sorting does not spill.
    Tasks that follow each other stay together: a stage then lies in few files.
    """
    if "task_id" not in keys:
        return df.repartition(*partitions_for(df), *keys).dropDuplicates(keys)
    near = df.withColumn("_near", F.floor(F.col("task_id") / NEAR_TASKS))
    return near.repartition(*partitions_for(df), *ATTEMPT, "_near").dropDuplicates([*keys, "_near"]).drop("_near")


def latest_captures(app_attempts: DataFrame) -> DataFrame:
    """One row per attempt: the capture with the largest ``fetched_at``.

    Ties go to the larger ``last_updated_ms``.  ``end_ms`` of -1 (still
    running) becomes null and ``app_name`` is trimmed (the name as captured is
    kept in ``captured_name``).  The capture count and the first and last
    capture times are kept.
    """
    cols = [c for c in app_attempts.columns if c not in ATTEMPT]
    latest = app_attempts.groupBy(*ATTEMPT).agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "last_updated_ms")).alias("r"),
        F.count(F.lit(1)).cast("int").alias("n_captures"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return latest.select(*ATTEMPT, "r.*", "n_captures", "first_seen", "last_seen").withColumns(
        {
            "end_ms": F.when(F.col("end_ms") != -1, F.col("end_ms")),
            "captured_name": F.col("app_name"),
            "app_name": F.trim("app_name"),
        }
    )
