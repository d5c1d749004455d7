"""Listings: applications, attempts, jobs, stages, tasks, executors, SQL, settings.

Each listing is a projection and filter over the current state of a captured
table, with the run-history service's display rules (name fallbacks, status
filters, pages per attempt) applied as column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.formatting import clip, duration_text, size_text, utc_time
from runlens.functions.keys import ATTEMPT, STAGE
from runlens.history import RunHistory

# Settings whose key contains one of these words (case-insensitive) are hidden.
SECRET_WORDS = ("secret", "password", "token", "credential")
REDACTED = "*********(redacted)"


def _status(completed):
    return F.when(completed, F.lit("COMPLETED")).otherwise(F.lit("RUNNING"))


def application_detail(spark: SparkSession, source) -> DataFrame:
    """Per application, its latest attempt's fields and its number of attempts."""
    h = RunHistory.of(spark, source)
    return h.latest_attempts().select(
        "app_id", "attempt_id", "app_name", "spark_user", "start_ms", "end_ms",
        "duration_ms", "completed", "spark_version", "n_attempts")


def list_applications(spark: SparkSession, source, status: str = "any",
                      min_start: int | None = None, max_start: int | None = None,
                      min_end: int | None = None, max_end: int | None = None,
                      limit: int | None = None) -> DataFrame:
    """Applications newest end first (running first), filtered by status and dates.

    A date filter keeps an application when any of its attempts lies in all
    the given ranges; the status is that of the latest attempt.
    """
    h = RunHistory.of(spark, source)
    apps = h.latest_attempts()
    bounds = [(min_start, "start_ms", ">="), (max_start, "start_ms", "<="),
              (min_end, "end_ms", ">="), (max_end, "end_ms", "<=")]
    conds = [F.col(c) >= v if op == ">=" else F.col(c) <= v
             for v, c, op in bounds if v is not None]
    if conds:
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        in_range = h.attempts().where(cond).select("app_id").distinct()
        apps = apps.join(in_range, "app_id", "left_semi")
    if status.lower() == "completed":
        apps = apps.where("completed")
    elif status.lower() == "running":
        apps = apps.where(~F.col("completed"))
    out = apps.select("app_id", "app_name", _status(F.col("completed")).alias("status"),
                      "start_ms", "end_ms", "duration_ms", "spark_user", "n_attempts")
    out = out.orderBy(F.col("end_ms").desc_nulls_first(), "app_id")
    return out.limit(limit) if limit is not None else out


def list_attempts(spark: SparkSession, source) -> DataFrame:
    """Every attempt with status, times, version, log source and a latest flag."""
    h = RunHistory.of(spark, source)
    latest = h.latest_attempts().select(*ATTEMPT, F.lit(True).alias("is_latest"))
    return (h.attempts().join(latest, ATTEMPT, "left")
            .select(*ATTEMPT, _status(F.col("completed")).alias("status"), "start_ms",
                    "end_ms", "duration_ms", "spark_version", "log_source",
                    F.coalesce("is_latest", F.lit(False)).alias("is_latest")))


def latest_attempt(spark: SparkSession, source) -> DataFrame:
    """Tasks restricted to each application's latest attempt (the default scope)."""
    h = RunHistory.of(spark, source)
    latest = h.latest_attempts().select(*ATTEMPT)
    return (h.table("task_attempts").join(latest, ATTEMPT, "left_semi")
            .select(*ATTEMPT, "task_id", "stage_id", "stage_attempt", "status",
                    "launch_ms", "finish_ms"))


def latest_applications(spark: SparkSession, source, n: int = 1) -> DataFrame:
    """The ``n`` most recently started applications, ranked from 1."""
    h = RunHistory.of(spark, source)
    top = (h.latest_attempts().select("app_id", F.col("captured_name").alias("app_name"), "start_ms")
           .orderBy(F.col("start_ms").desc(), "app_id").limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("start_ms").desc(), "app_id"))
    return top.select(rank.cast("int").alias("rank"), "app_id", "app_name", "start_ms")


def list_jobs(spark: SparkSession, source, status: str = "all") -> DataFrame:
    """Jobs with a display name (name, else description) and their stage total."""
    h = RunHistory.of(spark, source)
    jobs = h.table("run_jobs")
    if status.lower() != "all":
        jobs = jobs.where(F.lower("status") == status.lower())
    display = F.when(F.trim("name") != "", F.col("name")).otherwise(F.col("description"))
    total = (F.col("num_completed_stages") + F.col("num_active_stages")
             + F.col("num_failed_stages") + F.col("num_skipped_stages"))
    return jobs.select(*ATTEMPT, "job_id", "status", display.alias("display_name"),
                       "submit_ms", "complete_ms", "num_tasks", "num_completed_tasks",
                       total.cast("int").alias("total_stages"),
                       F.array_join("stage_ids", ", ").alias("stage_ids_text"))


def list_stages(spark: SparkSession, source, status: str = "all") -> DataFrame:
    """Stage attempts with progress, duration, I/O and shuffle volumes."""
    h = RunHistory.of(spark, source)
    stages = h.table("run_stages")
    if status.lower() != "all":
        stages = stages.where(F.lower("status") == status.lower())
    return stages.select(
        *STAGE, "name", "status",
        F.concat_ws("/", F.col("num_complete_tasks").cast("string"),
                    F.col("num_tasks").cast("string")).alias("progress"),
        (F.col("complete_ms") - F.col("submit_ms")).alias("duration_ms"),
        "input_bytes", "output_bytes", "shuffle_read_bytes", "shuffle_write_bytes")


def _task_order(sort: str) -> list:
    """Ordering of a task page: by id, or run time ascending or descending, ties by id."""
    if sort == "ID":
        return [F.col("task_id").asc()]
    if sort == "runtime":
        return [F.col("run_ms").asc_nulls_last(), F.col("task_id").asc()]
    if sort == "-runtime":
        return [F.col("run_ms").desc_nulls_last(), F.col("task_id").asc()]
    raise ValueError("sort must be one of ID, runtime, -runtime")


def list_tasks(spark: SparkSession, source, sort: str = "-runtime", offset: int = 0,
               length: int = 20) -> DataFrame:
    """One page of each stage attempt's tasks.

    The rank filter becomes a per-group limit that Spark applies before the
    shuffle as well, so a stage with millions of tasks only ships its page.
    """
    h = RunHistory.of(spark, source)
    tasks = h.table("task_attempts").select(
        *STAGE, "task_id", "task_index", "status", "executor_id", "host",
        F.col("metrics.run_ms").alias("run_ms"))
    rank = F.row_number().over(Window.partitionBy(*STAGE).orderBy(*_task_order(sort)))
    ranked = tasks.withColumn("rank", rank.cast("int"))
    page = ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + length))
    return page.select(*STAGE, "rank", "task_id", "task_index", "status", "executor_id",
                       "host", "run_ms")


def list_executors(spark: SparkSession, source, all: bool = False) -> DataFrame:
    """Active executors, or all of them including dead ones; the driver included."""
    h = RunHistory.of(spark, source)
    ex = h.table("run_executors")
    if not all:
        ex = ex.where("is_active")
    return ex.select(*ATTEMPT, "executor_id", "host_port", "is_active", "total_cores",
                     "total_tasks", "failed_tasks", "total_duration_ms", "total_gc_ms",
                     "memory_used", "max_memory")


def list_sql(spark: SparkSession, source, offset: int = 0, length: int = 20) -> DataFrame:
    """One page of SQL executions per attempt with job counts by outcome."""
    h = RunHistory.of(spark, source)
    rank = F.row_number().over(Window.partitionBy(*ATTEMPT).orderBy("execution_id"))
    ranked = h.table("sql_runs").withColumn("rank", rank.cast("int"))
    page = ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + length))
    def n(c):
        return F.size(F.coalesce(c, F.array().cast("array<int>"))).cast("int")
    return page.select(*ATTEMPT, "rank", "execution_id", "status", "description",
                       "duration_ms", n("success_job_ids").alias("n_succeeded"),
                       n("failed_job_ids").alias("n_failed"),
                       n("running_job_ids").alias("n_running"))


def runtime_environment(spark: SparkSession, source) -> DataFrame:
    """Java version, Java home and Scala version of every attempt."""
    h = RunHistory.of(spark, source)
    props = h.table("env_properties")
    def rt(k):
        return F.max(F.when((F.col("scope") == "runtime") & (F.col("key") == k), F.col("value")))
    return props.groupBy(*ATTEMPT).agg(
        rt("Java Version").alias("java_version"), rt("Java Home").alias("java_home"),
        rt("Scala Version").alias("scala_version"))


def spark_properties(spark: SparkSession, source) -> DataFrame:
    """Spark settings of every attempt as key and value rows."""
    h = RunHistory.of(spark, source)
    return (h.table("env_properties").where(F.col("scope") == "spark")
            .select(*ATTEMPT, "key", "value"))


def is_secret(key) -> F.Column:
    """Whether a setting key names a secret (see ``SECRET_WORDS``)."""
    k = F.lower(key)
    cond = F.lit(False)
    for w in SECRET_WORDS:
        cond = cond | k.contains(w)
    return cond


def redacted_properties(spark: SparkSession, source) -> DataFrame:
    """Settings safe to export: values of secret-like keys are hidden."""
    h = RunHistory.of(spark, source)
    props = h.table("env_properties")
    return props.select(*ATTEMPT, "scope", "key",
                        F.when(is_secret(F.col("key")), F.lit(REDACTED))
                        .otherwise(F.col("value")).alias("value"))


def display_stages(spark: SparkSession, source) -> DataFrame:
    """Report-ready stage table: readable times, durations, sizes and progress."""
    h = RunHistory.of(spark, source)
    st = h.table("run_stages")
    return st.select(
        *STAGE, clip(F.col("name"), 35).alias("name"),
        utc_time(F.col("submit_ms")).alias("submitted"),
        duration_text(F.col("complete_ms") - F.col("submit_ms")).alias("duration"),
        size_text(F.col("input_bytes")).alias("input"),
        size_text(F.col("shuffle_read_bytes")).alias("shuffle_read"),
        F.concat_ws("/", F.col("num_complete_tasks").cast("string"),
                    F.col("num_tasks").cast("string")).alias("progress"))


def stage_detail(spark: SparkSession, source) -> DataFrame:
    """Every stage attempt with run time, GC and spill, and its tasks nested.

    The nested array is a display form and holds a whole stage in one row;
    for large stages use :func:`list_tasks`, which pages them.
    """
    h = RunHistory.of(spark, source)
    duration = F.col("finish_ms") - F.col("launch_ms")
    tasks = h.table("task_attempts").select(
        *STAGE, F.struct(
            "task_id", "status", "executor_id",
            F.when((F.col("status") != "RUNNING") & (duration >= 0), duration)
            .alias("duration_ms")).alias("t"))
    nested = tasks.groupBy(*STAGE).agg(F.array_sort(F.collect_list("t")).alias("tasks"))
    st = h.table("run_stages").select(*STAGE, "status", "executor_run_ms", "jvm_gc_ms",
                                      "memory_spill_bytes", "disk_spill_bytes")
    empty = F.array().cast("array<struct<task_id:bigint,status:string,executor_id:string,"
                           "duration_ms:bigint>>")
    return (st.join(nested, STAGE, "left")
            .withColumn("tasks", F.coalesce("tasks", empty)))


# Expected-result SQL (DuckDB, tables registered under their names) stating what
# the listings above return; the test suite compares each query with it.
_ATTEMPTS_CTE = """
WITH c AS (
  SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id),
         row_number() OVER (PARTITION BY app_id, coalesce(attempt_id, '')
                            ORDER BY fetched_at DESC, last_updated_ms DESC NULLS LAST) AS rn
  FROM app_attempts),
a AS (
  SELECT app_id, attempt_id, trim(app_name) AS app_name, app_name AS captured_name, spark_user, start_ms,
         CASE WHEN end_ms = -1 THEN NULL ELSE end_ms END AS end_ms, last_updated_ms, duration_ms,
         completed, spark_version, log_source
  FROM c WHERE rn = 1),
l AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY start_ms DESC, attempt_id DESC) AS latest_rank,
         count(*) OVER (PARTITION BY app_id) AS n_attempts
  FROM a)
"""

APPLICATION_DETAIL_SQL = _ATTEMPTS_CTE + """
SELECT app_id, attempt_id, app_name, spark_user, start_ms, end_ms, duration_ms, completed,
       spark_version, CAST(n_attempts AS INTEGER) AS n_attempts
FROM l WHERE latest_rank = 1
"""

LIST_ATTEMPTS_SQL = _ATTEMPTS_CTE + """
SELECT app_id, attempt_id, CASE WHEN completed THEN 'COMPLETED' ELSE 'RUNNING' END AS status,
       start_ms, end_ms, duration_ms, spark_version, log_source, latest_rank = 1 AS is_latest
FROM l
"""

LATEST_APPLICATIONS_SQL = _ATTEMPTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY start_ms DESC, app_id) AS INTEGER) AS rank,
       app_id, captured_name AS app_name, start_ms
FROM l WHERE latest_rank = 1
ORDER BY start_ms DESC, app_id LIMIT 1
"""

LATEST_ATTEMPT_SQL = _ATTEMPTS_CTE + """
SELECT DISTINCT t.app_id, coalesce(t.attempt_id, '') AS attempt_id, t.task_id, t.stage_id,
       t.stage_attempt, t.status, t.launch_ms, t.finish_ms
FROM task_attempts t JOIN l ON l.app_id = t.app_id AND l.attempt_id = coalesce(t.attempt_id, '')
WHERE l.latest_rank = 1
"""

LIST_JOBS_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, job_id, status,
       CASE WHEN trim(name) <> '' THEN name ELSE description END AS display_name,
       submit_ms, complete_ms, num_tasks, num_completed_tasks,
       CAST(num_completed_stages + num_active_stages + num_failed_stages + num_skipped_stages
            AS INTEGER) AS total_stages,
       array_to_string(stage_ids, ', ') AS stage_ids_text
FROM run_jobs
"""

LIST_STAGES_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, name, status,
       CAST(num_complete_tasks AS VARCHAR) || '/' || CAST(num_tasks AS VARCHAR) AS progress,
       complete_ms - submit_ms AS duration_ms, input_bytes, output_bytes, shuffle_read_bytes,
       shuffle_write_bytes
FROM run_stages
"""

LIST_EXECUTORS_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, executor_id, host_port, is_active,
       total_cores, total_tasks, failed_tasks, total_duration_ms, total_gc_ms, memory_used, max_memory
FROM run_executors WHERE is_active
"""

LIST_SQL_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id, coalesce(attempt_id, '')
                                    ORDER BY execution_id) AS INTEGER) AS rank
  FROM sql_runs)
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, rank, execution_id, status, description,
       duration_ms, CAST(coalesce(len(success_job_ids), 0) AS INTEGER) AS n_succeeded,
       CAST(coalesce(len(failed_job_ids), 0) AS INTEGER) AS n_failed,
       CAST(coalesce(len(running_job_ids), 0) AS INTEGER) AS n_running
FROM r WHERE rank <= 20
"""

RUNTIME_ENVIRONMENT_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
       max(CASE WHEN scope = 'runtime' AND key = 'Java Version' THEN value END) AS java_version,
       max(CASE WHEN scope = 'runtime' AND key = 'Java Home' THEN value END) AS java_home,
       max(CASE WHEN scope = 'runtime' AND key = 'Scala Version' THEN value END) AS scala_version
FROM env_properties GROUP BY 1, 2
"""

SPARK_PROPERTIES_SQL = """
SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, key, value
FROM env_properties WHERE scope = 'spark'
"""

REDACTED_PROPERTIES_SQL = """
SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, scope, key,
       CASE WHEN regexp_matches(lower(key), 'secret|password|token|credential')
            THEN '*********(redacted)' ELSE value END AS value
FROM env_properties
"""

LIST_APPLICATIONS_SQL = _ATTEMPTS_CTE + """
SELECT app_id, app_name, CASE WHEN completed THEN 'COMPLETED' ELSE 'RUNNING' END AS status, start_ms, end_ms,
       duration_ms, spark_user, CAST(n_attempts AS INTEGER) AS n_attempts
FROM l WHERE latest_rank = 1
"""

LIST_TASKS_SQL = """
WITH t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, task_id,
                  task_index, status, executor_id, host, metrics.run_ms AS run_ms FROM task_attempts),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt
                                        ORDER BY run_ms DESC NULLS LAST, task_id) AS INTEGER) AS rank FROM t)
SELECT app_id, attempt_id, stage_id, stage_attempt, rank, task_id, task_index, status, executor_id, host, run_ms
FROM r WHERE rank <= 20
"""

DISPLAY_STAGES_SQL = """
WITH s AS (SELECT *, complete_ms - submit_ms AS d FROM run_stages)
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, substr(name, 1, 35) AS name,
       CASE WHEN submit_ms IS NULL OR submit_ms = 0 THEN 'N/A'
            ELSE strftime(make_timestamp(submit_ms * 1000), '%Y-%m-%d %H:%M:%S') || ' UTC' END AS submitted,
       CASE WHEN d IS NULL OR d < 0 THEN 'N/A'
            WHEN d < 1000 THEN CAST(d AS VARCHAR) || 'ms'
            WHEN d < 60000 THEN CAST((d * 20 + 1000) // 2000 // 10 AS VARCHAR) || '.'
                                || CAST((d * 20 + 1000) // 2000 % 10 AS VARCHAR) || 's'
            WHEN d < 3600000 THEN CAST(d // 60000 AS VARCHAR) || 'm ' || CAST(d % 60000 // 1000 AS VARCHAR) || 's'
            ELSE CAST(d // 3600000 AS VARCHAR) || 'h ' || CAST(d % 3600000 // 60000 AS VARCHAR) || 'm' END
         AS duration,
       {input} AS input, {shuffle} AS shuffle_read,
       CAST(num_complete_tasks AS VARCHAR) || '/' || CAST(num_tasks AS VARCHAR) AS progress
FROM s
"""


def _size_sql(col: str) -> str:
    one = ("CAST(({c} * 20 + {u}) // {w} // 10 AS VARCHAR) || '.' || "
           "CAST(({c} * 20 + {u}) // {w} % 10 AS VARCHAR)")
    two = ("CAST(({c} * 200 + {u}) // {w} // 100 AS VARCHAR) || '.' || "
           "lpad(CAST(({c} * 200 + {u}) // {w} % 100 AS VARCHAR), 2, '0')")
    return (f"CASE WHEN {col} IS NULL OR {col} < 0 THEN 'N/A' "
            f"WHEN {col} < 1024 THEN CAST({col} AS VARCHAR) || ' B' "
            f"WHEN {col} < 1048576 THEN {one.format(c=col, u=1024, w=2048)} || ' KB' "
            f"WHEN {col} < 1073741824 THEN {one.format(c=col, u=1048576, w=2097152)} || ' MB' "
            f"ELSE {two.format(c=col, u=1073741824, w=2147483648)} || ' GB' END")


DISPLAY_STAGES_SQL = DISPLAY_STAGES_SQL.replace("{input}", _size_sql("CAST(input_bytes AS HUGEINT)")).replace(
    "{shuffle}", _size_sql("CAST(shuffle_read_bytes AS HUGEINT)"))

STAGE_DETAIL_SQL = """
WITH t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, task_id,
                  status, executor_id,
                  CASE WHEN status <> 'RUNNING' AND finish_ms - launch_ms >= 0 THEN finish_ms - launch_ms END AS d
           FROM task_attempts),
n AS (SELECT app_id, attempt_id, stage_id, stage_attempt,
             list({'task_id': task_id, 'status': status, 'executor_id': executor_id, 'duration_ms': d}
                  ORDER BY task_id) AS tasks
      FROM t GROUP BY ALL)
SELECT s.app_id, coalesce(s.attempt_id, '') AS attempt_id, s.stage_id, s.stage_attempt, s.status,
       s.executor_run_ms, s.jvm_gc_ms, s.memory_spill_bytes, s.disk_spill_bytes, coalesce(n.tasks, []) AS tasks
FROM run_stages s LEFT JOIN n ON n.app_id = s.app_id AND n.attempt_id = coalesce(s.attempt_id, '')
  AND n.stage_id = s.stage_id AND n.stage_attempt = s.stage_attempt
"""


def display_applications(spark: SparkSession, source) -> DataFrame:
    """Report-ready applications: status, clipped name, readable times and duration."""
    h = RunHistory.of(spark, source)
    a = h.latest_attempts()
    status = F.when(F.col("completed"), F.lit("COMPLETED")).otherwise(F.lit("RUNNING"))
    return a.select(
        "app_id", clip(F.col("app_name"), 40).alias("name"),
        status.alias("status"),
        utc_time(F.col("start_ms")).alias("started"), utc_time(F.col("end_ms")).alias("ended"),
        duration_text(F.col("duration_ms")).alias("duration"), "spark_user", "n_attempts")


def display_jobs(spark: SparkSession, source) -> DataFrame:
    """Report-ready jobs: status, clipped display name, times and task progress."""
    h = RunHistory.of(spark, source)
    j = h.table("run_jobs")
    name = F.when(F.trim("name") != "", F.col("name")).otherwise(F.col("description"))
    return j.select(
        *ATTEMPT, "job_id", "status",
        clip(name, 50).alias("name"), utc_time(F.col("submit_ms")).alias("submitted"),
        duration_text(F.col("complete_ms") - F.col("submit_ms")).alias("duration"),
        F.concat_ws("/", F.format_number("num_completed_tasks", 0),
                    F.format_number("num_tasks", 0)).alias("tasks"))


def display_executors(spark: SparkSession, source) -> DataFrame:
    """Report-ready executors: clipped host, task counts, task and GC time, storage memory."""
    h = RunHistory.of(spark, source)
    e = h.table("run_executors")
    return e.select(
        *ATTEMPT, "executor_id", clip(F.col("host_port"), 20).alias("host"),
        F.when(F.col("is_active"), F.lit("active")).otherwise(F.lit("dead")).alias("state"),
        "total_cores", "total_tasks", "failed_tasks",
        duration_text(F.col("total_duration_ms")).alias("task_time"),
        duration_text(F.col("total_gc_ms")).alias("gc_time"),
        F.concat_ws(" / ", size_text(F.col("memory_used")), size_text(F.col("max_memory"))).alias("storage"))


def display_sql(spark: SparkSession, source) -> DataFrame:
    """Report-ready SQL executions: status, clipped description, duration, job lists."""
    from runlens.operators.links import job_ids_union
    h = RunHistory.of(spark, source)
    s = h.table("sql_runs")
    jobs = job_ids_union(F.col("success_job_ids"), F.col("failed_job_ids"), F.col("running_job_ids"))
    return s.select(
        *ATTEMPT, "execution_id", "status",
        clip(F.col("description"), 50).alias("description"),
        duration_text(F.col("duration_ms")).alias("duration"),
        F.when(F.size(jobs) > 0, F.array_join(jobs, ", ")).otherwise(F.lit("None")).alias("jobs"))


def job_detail(spark: SparkSession, source) -> DataFrame:
    """Per job: readable times, its stage ids, and stage and task counts by state."""
    h = RunHistory.of(spark, source)
    j = h.table("run_jobs")
    name = F.when(F.trim("name") != "", F.col("name")).otherwise(F.col("description"))
    return j.select(
        *ATTEMPT, "job_id", name.alias("name"), "status",
        utc_time(F.col("submit_ms")).alias("submitted"), utc_time(F.col("complete_ms")).alias("completed"),
        duration_text(F.col("complete_ms") - F.col("submit_ms")).alias("duration"),
        F.array_join("stage_ids", ", ").alias("stage_ids_text"),
        "num_active_stages", "num_completed_stages", "num_skipped_stages", "num_failed_stages",
        "num_tasks", "num_active_tasks", "num_completed_tasks", "num_skipped_tasks", "num_failed_tasks",
        "num_killed_tasks")


def sql_detail(spark: SparkSession, source) -> DataFrame:
    """Per SQL execution: status, duration, job id lists (``None`` when empty), error, plan size."""
    from runlens.plans.tree import effective_plan
    h = RunHistory.of(spark, source)
    s = h.table("sql_runs")
    nodes = effective_plan(h).where(~F.col("reused")).groupBy(*EXECUTION_KEY).agg(
        F.count(F.lit(1)).alias("n_plan_nodes"))

    def ids(c: str):
        return F.when(F.coalesce(F.size(c), F.lit(0)) > 0, F.array_join(F.array_sort(c), ", ")) \
            .otherwise(F.lit("None"))
    return s.join(nodes, EXECUTION_KEY, "left").select(
        *EXECUTION_KEY, "status", "description", duration_text(F.col("duration_ms")).alias("duration"),
        ids("success_job_ids").alias("succeeded_jobs"), ids("failed_job_ids").alias("failed_jobs"),
        ids("running_job_ids").alias("running_jobs"), "error_message",
        F.coalesce("n_plan_nodes", F.lit(0)).alias("n_plan_nodes"))


EXECUTION_KEY = ["app_id", "attempt_id", "execution_id"]


def list_rdds(spark: SparkSession, source) -> DataFrame:
    """Cached RDDs per attempt, from the event logs, with readable sizes."""
    from runlens.operators.entities import build_rdds
    r = build_rdds(spark, RunHistory.of(spark, source))
    return r.select(*ATTEMPT, "rdd_id", "num_cached_partitions",
                    size_text(F.col("memory_used")).alias("memory"), size_text(F.col("disk_used")).alias("disk"))


def list_processes(spark: SparkSession, source) -> DataFrame:
    """Auxiliary processes per attempt, from the event logs, with the names of their logs."""
    from runlens.operators.entities import build_processes
    p = build_processes(spark, RunHistory.of(spark, source))
    return p.select(*ATTEMPT, "process_id", "host_port", "total_cores", "is_active",
                    F.array_join("log_names", ", ").alias("logs"))


JOB_DETAIL_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, job_id,
       CASE WHEN trim(name) <> '' THEN name ELSE description END AS name, status,
       CASE WHEN submit_ms IS NULL OR submit_ms = 0 THEN 'N/A'
            ELSE strftime(make_timestamp(submit_ms * 1000), '%Y-%m-%d %H:%M:%S') || ' UTC' END AS submitted,
       CASE WHEN complete_ms IS NULL OR complete_ms = 0 THEN 'N/A'
            ELSE strftime(make_timestamp(complete_ms * 1000), '%Y-%m-%d %H:%M:%S') || ' UTC' END AS completed,
       {duration} AS duration,
       array_to_string(stage_ids, ', ') AS stage_ids_text, num_active_stages, num_completed_stages,
       num_skipped_stages, num_failed_stages, num_tasks, num_active_tasks, num_completed_tasks,
       num_skipped_tasks, num_failed_tasks, num_killed_tasks
FROM (SELECT *, complete_ms - submit_ms AS d FROM run_jobs)
"""

# Duration text in SQL: the same rules as ``duration_text``; {d} is the milliseconds.
_DURATION_TEMPLATE = """CASE WHEN {d} IS NULL OR {d} < 0 THEN 'N/A'
            WHEN {d} < 1000 THEN CAST({d} AS VARCHAR) || 'ms'
            WHEN {d} < 60000 THEN CAST(({d} * 20 + 1000) // 2000 // 10 AS VARCHAR) || '.'
                                || CAST(({d} * 20 + 1000) // 2000 % 10 AS VARCHAR) || 's'
            WHEN {d} < 3600000 THEN CAST({d} // 60000 AS VARCHAR) || 'm ' || CAST({d} % 60000 // 1000 AS VARCHAR) || 's'
            ELSE CAST({d} // 3600000 AS VARCHAR) || 'h ' || CAST({d} % 3600000 // 60000 AS VARCHAR) || 'm' END"""
_DURATION_SQL = _DURATION_TEMPLATE.format(d="d")

JOB_DETAIL_SQL = JOB_DETAIL_SQL.replace("{duration}", _DURATION_SQL)


def _sql_detail_sql() -> str:
    from runlens.plans.rules import _PLAN_CTE
    ids = ("CASE WHEN coalesce(len({c}), 0) > 0 THEN array_to_string(list_sort({c}), ', ') "
           "ELSE 'None' END")
    return _PLAN_CTE + f"""
, pn AS (SELECT app_id, attempt_id, execution_id, count(*) AS n FROM kept GROUP BY ALL),
x AS (SELECT *, coalesce(attempt_id, '') AS att, duration_ms AS d FROM sql_runs)
SELECT x.app_id, x.att AS attempt_id, x.execution_id, x.status, x.description,
       {_DURATION_SQL} AS duration,
       {ids.format(c='x.success_job_ids')} AS succeeded_jobs, {ids.format(c='x.failed_job_ids')} AS failed_jobs,
       {ids.format(c='x.running_job_ids')} AS running_jobs, x.error_message,
       coalesce(pn.n, 0) AS n_plan_nodes
FROM x LEFT JOIN pn ON pn.app_id = x.app_id AND pn.attempt_id = x.att AND pn.execution_id = x.execution_id
"""


SQL_DETAIL_SQL = _sql_detail_sql()


def _log_listing_sql() -> dict[str, str]:
    from runlens.operators.compare import _with
    from runlens.operators.entities import BUILD_PROCESSES_SQL, BUILD_RDDS_SQL
    return {
        "list_rdds": _with("WITH r AS (" + BUILD_RDDS_SQL.strip() + ")") + f"""
SELECT app_id, attempt_id, rdd_id, num_cached_partitions, {_size_sql('CAST(memory_used AS HUGEINT)')} AS memory,
       {_size_sql('CAST(disk_used AS HUGEINT)')} AS disk
FROM r
""",
        "list_processes": _with("WITH p AS (" + BUILD_PROCESSES_SQL.strip() + ")") + """
SELECT app_id, attempt_id, process_id, host_port, total_cores, is_active, array_to_string(log_names, ', ') AS logs
FROM p
""",
    }


LIST_RDDS_SQL = _log_listing_sql()["list_rdds"]
LIST_PROCESSES_SQL = _log_listing_sql()["list_processes"]


def _display_sql() -> dict[str, str]:
    def utc(col: str) -> str:
        return (f"CASE WHEN {col} IS NULL OR {col} = 0 THEN 'N/A' "
                f"ELSE strftime(make_timestamp({col} * 1000), '%Y-%m-%d %H:%M:%S') || ' UTC' END")

    def dur(col: str) -> str:
        return _DURATION_TEMPLATE.format(d=f"({col})")
    return {
        "display_applications": _ATTEMPTS_CTE + f"""
SELECT app_id, substr(app_name, 1, 40) AS name,
       CASE WHEN completed THEN 'COMPLETED' ELSE 'RUNNING' END AS status,
       {utc('start_ms')} AS started, {utc('end_ms')} AS ended, {dur('duration_ms')} AS duration,
       spark_user, CAST(n_attempts AS INTEGER) AS n_attempts
FROM l WHERE latest_rank = 1
""",
        "display_jobs": f"""
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, job_id, status,
       substr(CASE WHEN trim(name) <> '' THEN name ELSE description END, 1, 50) AS name,
       {utc('submit_ms')} AS submitted, {dur('complete_ms - submit_ms')} AS duration,
       concat_ws('/', format('{{:,}}', num_completed_tasks), format('{{:,}}', num_tasks)) AS tasks
FROM run_jobs
""",
        "display_executors": f"""
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, executor_id, substr(host_port, 1, 20) AS host,
       CASE WHEN is_active THEN 'active' ELSE 'dead' END AS state, total_cores, total_tasks, failed_tasks,
       {dur('total_duration_ms')} AS task_time, {dur('total_gc_ms')} AS gc_time,
       concat_ws(' / ', {_size_sql('CAST(memory_used AS HUGEINT)')}, {_size_sql('CAST(max_memory AS HUGEINT)')})
         AS storage
FROM run_executors
""",
        "display_sql": f"""
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id, status,
       substr(description, 1, 50) AS description, {dur('duration_ms')} AS duration,
       coalesce(nullif(array_to_string(list_sort(list_distinct(list_concat(coalesce(success_job_ids, []),
         coalesce(failed_job_ids, []), coalesce(running_job_ids, [])))), ', '), ''), 'None') AS jobs
FROM sql_runs
""",
    }


DISPLAY_APPLICATIONS_SQL = _display_sql()["display_applications"]
DISPLAY_JOBS_SQL = _display_sql()["display_jobs"]
DISPLAY_EXECUTORS_SQL = _display_sql()["display_executors"]
DISPLAY_SQL_SQL = _display_sql()["display_sql"]
