"""Aggregations: task quantiles, resources, workload, overviews and shares.

Per-attempt totals are computed with a partial (map-side) aggregation and
joined back, rather than with a window over the attempt, so that a hot
application never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT, STAGE
from runlens.functions.quantiles import DEFAULT_QUANTILES, quantiles_of_columns
from runlens.history import RunHistory


def scheduler_delay() -> Column:
    """max(0, duration - run - deserialize - result serialization - getting result)."""
    m = "metrics."
    return F.greatest(F.lit(0), (F.col("finish_ms") - F.col("launch_ms")) - F.col(m + "run_ms")
                      - F.col(m + "deserialize_ms") - F.col(m + "result_serialize_ms")
                      - F.col("getting_result_ms"))


def successful_tasks(h: RunHistory) -> DataFrame:
    """Distinct successful task attempts (the population of every task quantile)."""
    return h.table("task_attempts").where(F.col("status") == "SUCCESS")


# (metric name, expression) of the seventeen task metrics summarised per stage.
def _task_metrics() -> list[tuple[str, Column]]:
    m = "metrics."
    return [
        ("duration", F.col("finish_ms") - F.col("launch_ms")),
        ("run_ms", F.col(m + "run_ms")),
        ("gc_ms", F.col(m + "gc_ms")),
        ("scheduler_delay", scheduler_delay()),
        ("deserialize_ms", F.col(m + "deserialize_ms")),
        ("result_bytes", F.col(m + "result_bytes")),
        ("peak_memory_bytes", F.col(m + "peak_memory_bytes")),
        ("memory_spill_bytes", F.col(m + "memory_spill_bytes")),
        ("disk_spill_bytes", F.col(m + "disk_spill_bytes")),
        ("input_bytes", F.col(m + "input_bytes")),
        ("input_records", F.col(m + "input_records")),
        ("output_bytes", F.col(m + "output_bytes")),
        ("output_records", F.col(m + "output_records")),
        ("shuffle_read_bytes", F.col(m + "shuffle_local_bytes") + F.col(m + "shuffle_remote_bytes")),
        ("shuffle_read_records", F.col(m + "shuffle_records_read")),
        ("shuffle_write_bytes", F.col(m + "shuffle_write_bytes")),
        ("shuffle_write_records", F.col(m + "shuffle_records_written")),
    ]


_IO_GROUPS = ["input", "output", "shuffle_read", "shuffle_write"]


def task_quantiles(spark: SparkSession, source,
                   quantiles: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """Quantiles of seventeen task metrics per stage attempt, successful tasks only.

    An I/O group (bytes and records) is shown only where one of its byte
    quantiles is positive.
    """
    h = RunHistory.of(spark, source)
    metrics = dict(_task_metrics())
    values = successful_tasks(h).select(*STAGE, *[value.cast("double").alias(name) for name, value in metrics.items()])
    q = quantiles_of_columns(values, STAGE, list(metrics), quantiles)

    def hidden(io: str) -> Column:
        positive = F.exists("found", lambda x: (x["metric"] == f"{io}_bytes") & (x["value"] > 0))
        return F.when(~positive, F.array(F.lit(f"{io}_bytes"), F.lit(f"{io}_records"))).otherwise(F.array().cast("array<string>"))

    q = q.withColumn("hidden", F.flatten(F.array(*[hidden(io) for io in _IO_GROUPS])))
    return q.select(*STAGE, F.inline(F.filter("found", lambda x: ~F.array_contains("hidden", x["metric"]))))


def _spark_setting(props: DataFrame, key: str) -> Column:
    return F.max(F.when((F.col("scope") == "spark") & (F.col("key") == key), F.trim("value")))


def settings_by_attempt(h: RunHistory, keys: dict[str, str]) -> DataFrame:
    """One row per attempt with env_properties rows, a column per spark setting."""
    props = h.table("env_properties")
    return props.groupBy(*ATTEMPT).agg(*[_spark_setting(props, k).alias(c)
                                         for c, k in keys.items()])


def summary_resources(spark: SparkSession, source) -> DataFrame:
    """Memory, cores, instances, executor counts and key settings per attempt."""
    h = RunHistory.of(spark, source)
    s = settings_by_attempt(h, {
        "driver_memory": "spark.driver.memory", "executor_memory": "spark.executor.memory",
        "executor_cores": "spark.executor.cores",
        "executor_instances": "spark.executor.instances",
        "_dyn": "spark.dynamicAllocation.enabled", "_parts": "spark.sql.shuffle.partitions",
        "_ser": "spark.serializer"})
    ex = h.table("run_executors").where(F.col("executor_id") != "driver").groupBy(*ATTEMPT).agg(
        F.count(F.lit(1)).cast("int").alias("total_executors"),
        F.count_if("is_active").cast("int").alias("active_executors"))
    keys = s.select(*ATTEMPT).unionByName(
        h.table("run_executors").select(*ATTEMPT)).distinct()
    out = keys.join(s, ATTEMPT, "left").join(ex, ATTEMPT, "left")
    return out.select(
        *ATTEMPT, "driver_memory", "executor_memory", "executor_cores", "executor_instances",
        F.coalesce(F.lower("_dyn"), F.lit("false")).alias("dynamic_allocation"),
        F.coalesce("_parts", F.lit("200")).alias("shuffle_partitions"),
        F.coalesce(F.substring_index("_ser", ".", -1), F.lit("JavaSerializer")).alias("serializer"),
        F.coalesce("total_executors", F.lit(0)).alias("total_executors"),
        F.coalesce("active_executors", F.lit(0)).alias("active_executors"))


def summary_workload(spark: SparkSession, source) -> DataFrame:
    """Counts of jobs, stages and SQL executions by status, plus task totals over jobs."""
    h = RunHistory.of(spark, source)
    status = F.coalesce(F.upper("status"), F.lit("UNKNOWN"))
    parts = [h.table(t).select(*ATTEMPT, F.lit(e).alias("entity"), status.alias("status"))
             for e, t in (("jobs", "run_jobs"), ("stages", "run_stages"), ("sql", "sql_runs"))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = rows.groupBy(*ATTEMPT, "entity", "status").agg(F.count(F.lit(1)).alias("n"))
    tasks = h.table("run_jobs").groupBy(*ATTEMPT).agg(
        F.sum("num_completed_tasks").alias("COMPLETED"), F.sum("num_tasks").alias("TOTAL"))
    task_rows = tasks.select(*ATTEMPT, F.lit("tasks").alias("entity"), F.inline(F.array(
        F.struct(F.lit("COMPLETED").alias("status"), F.col("COMPLETED").cast("long").alias("n")),
        F.struct(F.lit("TOTAL").alias("status"), F.col("TOTAL").cast("long").alias("n")))))
    return counts.unionByName(task_rows)


def _count_by_attempt(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*ATTEMPT).agg(F.count(F.lit(1)).alias(name))


def application_summary(spark: SparkSession, source) -> DataFrame:
    """One overview row per attempt: identity, status, versions, master and workload."""
    h = RunHistory.of(spark, source)
    jobs = h.table("run_jobs").groupBy(*ATTEMPT).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum("num_completed_tasks").cast("long").alias("completed_tasks"),
        F.sum("num_tasks").cast("long").alias("total_tasks"))
    stages = _count_by_attempt(h.table("run_stages"), "n_stages")
    sql = _count_by_attempt(h.table("sql_runs"), "n_sql")
    ex = _count_by_attempt(h.table("run_executors").where(F.col("executor_id") != "driver"),
                           "n_executors")
    master = h.table("env_properties").where(
        (F.col("scope") == "spark") & (F.col("key") == "spark.master")).groupBy(*ATTEMPT).agg(
        F.max("value").alias("master"))
    out = h.attempts()
    for part in (master, jobs, stages, sql, ex):
        out = out.join(part, ATTEMPT, "left")
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        *ATTEMPT, "app_name", "spark_user",
        F.when(F.col("completed"), F.lit("COMPLETED")).otherwise(F.lit("RUNNING")).alias("status"),
        "duration_ms", "spark_version", "master", zero("n_jobs"), zero("n_stages"),
        zero("n_sql"), zero("completed_tasks"), zero("total_tasks"), zero("n_executors"))


def slowest_stage(spark: SparkSession, source) -> DataFrame:
    """Per attempt, the completed stage with the largest executor run time."""
    h = RunHistory.of(spark, source)
    cols = ["stage_id", "stage_attempt", "name", "executor_run_ms", "num_tasks",
            "input_bytes", "shuffle_read_bytes", "shuffle_write_bytes"]
    best = (h.table("run_stages").where(F.col("status") == "COMPLETE").groupBy(*ATTEMPT)
            .agg(F.max_by(F.struct(*cols), F.struct(
                F.col("executor_run_ms"), -F.col("stage_id"), -F.col("stage_attempt"))).alias("s")))
    return best.select(*ATTEMPT, "s.*")


def duration_breakdown(spark: SparkSession, source) -> DataFrame:
    """Each stage attempt's share of its attempt's run time, GC share and shuffle volume."""
    h = RunHistory.of(spark, source)
    st = h.table("run_stages")
    totals = st.groupBy(*ATTEMPT).agg(F.sum("executor_run_ms").alias("_total"))
    return st.join(totals, ATTEMPT).select(
        *STAGE, "executor_run_ms",
        F.try_divide(F.col("executor_run_ms").cast("double"),
                     F.nullif(F.col("_total"), F.lit(0))).alias("run_share"),
        F.try_divide(F.col("jvm_gc_ms").cast("double"),
                     F.nullif(F.col("executor_run_ms"), F.lit(0))).alias("gc_share"),
        (F.col("shuffle_read_bytes") + F.col("shuffle_write_bytes")).alias("shuffle_bytes"))


def executor_balance(spark: SparkSession, source) -> DataFrame:
    """Per attempt, executor churn and load skew (largest over mean task time)."""
    h = RunHistory.of(spark, source)
    ex = h.table("run_executors").where(F.col("executor_id") != "driver")
    agg = ex.groupBy(*ATTEMPT).agg(
        F.count(F.lit(1)).alias("n_executors"),
        F.count_if(F.col("remove_ms").isNotNull()).alias("n_removed"),
        F.max("total_duration_ms").alias("max_task_ms"),
        F.avg("total_duration_ms").alias("mean_task_ms"))
    return agg.withColumn("load_skew", F.try_divide(
        F.col("max_task_ms").cast("double"), F.nullif(F.col("mean_task_ms"), F.lit(0.0))))


# Expected-result SQL (DuckDB) stating what the summaries return.
SLOWEST_STAGE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, coalesce(attempt_id, '')
                               ORDER BY executor_run_ms DESC, stage_id, stage_attempt) AS rn
  FROM run_stages WHERE status = 'COMPLETE')
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, name,
       executor_run_ms, num_tasks, input_bytes, shuffle_read_bytes, shuffle_write_bytes
FROM r WHERE rn = 1
"""

DURATION_BREAKDOWN_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, executor_run_ms,
       executor_run_ms / nullif(sum(executor_run_ms) OVER (PARTITION BY app_id, coalesce(attempt_id, '')), 0)
         AS run_share,
       jvm_gc_ms / nullif(executor_run_ms, 0) AS gc_share,
       shuffle_read_bytes + shuffle_write_bytes AS shuffle_bytes
FROM run_stages
"""

EXECUTOR_BALANCE_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, count(*) AS n_executors,
       count(remove_ms) AS n_removed, max(total_duration_ms) AS max_task_ms,
       avg(total_duration_ms) AS mean_task_ms,
       max(total_duration_ms) / nullif(avg(total_duration_ms), 0) AS load_skew
FROM run_executors WHERE executor_id <> 'driver' GROUP BY 1, 2
"""

SUMMARY_WORKLOAD_SQL = """
WITH r AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id, 'jobs' AS entity,
         coalesce(upper(status), 'UNKNOWN') AS status FROM run_jobs
  UNION ALL
  SELECT app_id, coalesce(attempt_id, ''), 'stages', coalesce(upper(status), 'UNKNOWN') FROM run_stages
  UNION ALL
  SELECT app_id, coalesce(attempt_id, ''), 'sql', coalesce(upper(status), 'UNKNOWN') FROM sql_runs)
SELECT app_id, attempt_id, entity, status, count(*) AS n FROM r GROUP BY ALL
UNION ALL
SELECT app_id, coalesce(attempt_id, ''), 'tasks', 'COMPLETED', CAST(sum(num_completed_tasks) AS BIGINT)
FROM run_jobs GROUP BY 1, 2
UNION ALL
SELECT app_id, coalesce(attempt_id, ''), 'tasks', 'TOTAL', CAST(sum(num_tasks) AS BIGINT)
FROM run_jobs GROUP BY 1, 2
"""

SUMMARY_RESOURCES_SQL = """
WITH s AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
         max(CASE WHEN scope = 'spark' AND key = 'spark.driver.memory' THEN trim(value) END) AS driver_memory,
         max(CASE WHEN scope = 'spark' AND key = 'spark.executor.memory' THEN trim(value) END) AS executor_memory,
         max(CASE WHEN scope = 'spark' AND key = 'spark.executor.cores' THEN trim(value) END) AS executor_cores,
         max(CASE WHEN scope = 'spark' AND key = 'spark.executor.instances' THEN trim(value) END)
           AS executor_instances,
         max(CASE WHEN scope = 'spark' AND key = 'spark.dynamicAllocation.enabled' THEN trim(value) END) AS dyn,
         max(CASE WHEN scope = 'spark' AND key = 'spark.sql.shuffle.partitions' THEN trim(value) END) AS parts,
         max(CASE WHEN scope = 'spark' AND key = 'spark.serializer' THEN trim(value) END) AS ser
  FROM env_properties GROUP BY 1, 2),
e AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
         count(*) FILTER (WHERE executor_id <> 'driver') AS total_executors,
         count(*) FILTER (WHERE executor_id <> 'driver' AND is_active) AS active_executors
  FROM run_executors GROUP BY 1, 2),
k AS (SELECT app_id, attempt_id FROM s UNION SELECT app_id, attempt_id FROM e)
SELECT k.app_id, k.attempt_id, driver_memory, executor_memory, executor_cores, executor_instances,
       coalesce(lower(dyn), 'false') AS dynamic_allocation, coalesce(parts, '200') AS shuffle_partitions,
       coalesce(string_split(ser, '.')[-1], 'JavaSerializer') AS serializer,
       CAST(coalesce(total_executors, 0) AS INTEGER) AS total_executors,
       CAST(coalesce(active_executors, 0) AS INTEGER) AS active_executors
FROM k LEFT JOIN s USING (app_id, attempt_id) LEFT JOIN e USING (app_id, attempt_id)
"""

APPLICATION_SUMMARY_SQL = """
WITH c AS (
  SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id),
         row_number() OVER (PARTITION BY app_id, coalesce(attempt_id, '')
                            ORDER BY fetched_at DESC, last_updated_ms DESC NULLS LAST) AS rn
  FROM app_attempts),
a AS (SELECT * FROM c WHERE rn = 1),
j AS (SELECT app_id, coalesce(attempt_id, '') AS attempt_id, count(*) AS n_jobs,
             sum(num_completed_tasks) AS completed_tasks, sum(num_tasks) AS total_tasks
      FROM run_jobs GROUP BY 1, 2),
st AS (SELECT app_id, coalesce(attempt_id, '') AS attempt_id, count(*) AS n FROM run_stages GROUP BY 1, 2),
q AS (SELECT app_id, coalesce(attempt_id, '') AS attempt_id, count(*) AS n FROM sql_runs GROUP BY 1, 2),
e AS (SELECT app_id, coalesce(attempt_id, '') AS attempt_id, count(*) AS n FROM run_executors
      WHERE executor_id <> 'driver' GROUP BY 1, 2),
m AS (SELECT app_id, coalesce(attempt_id, '') AS attempt_id, max(value) AS master FROM env_properties
      WHERE scope = 'spark' AND key = 'spark.master' GROUP BY 1, 2)
SELECT a.app_id, a.attempt_id, trim(a.app_name) AS app_name, a.spark_user,
       CASE WHEN a.completed THEN 'COMPLETED' ELSE 'RUNNING' END AS status, a.duration_ms, a.spark_version,
       m.master, CAST(coalesce(j.n_jobs, 0) AS BIGINT) AS n_jobs, CAST(coalesce(st.n, 0) AS BIGINT) AS n_stages,
       CAST(coalesce(q.n, 0) AS BIGINT) AS n_sql, CAST(coalesce(j.completed_tasks, 0) AS BIGINT) AS completed_tasks,
       CAST(coalesce(j.total_tasks, 0) AS BIGINT) AS total_tasks, CAST(coalesce(e.n, 0) AS BIGINT) AS n_executors
FROM a LEFT JOIN m USING (app_id, attempt_id) LEFT JOIN j USING (app_id, attempt_id)
LEFT JOIN st USING (app_id, attempt_id) LEFT JOIN q USING (app_id, attempt_id) LEFT JOIN e USING (app_id, attempt_id)
"""

TASK_QUANTILES_SQL = """
WITH t AS (
  SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id, stage_attempt,
         finish_ms - launch_ms AS duration, metrics.run_ms AS run_ms, metrics.gc_ms AS gc_ms,
         greatest(0, finish_ms - launch_ms - metrics.run_ms - metrics.deserialize_ms
                     - metrics.result_serialize_ms - getting_result_ms) AS scheduler_delay,
         metrics.deserialize_ms AS deserialize_ms, metrics.result_bytes AS result_bytes,
         metrics.peak_memory_bytes AS peak_memory_bytes, metrics.memory_spill_bytes AS memory_spill_bytes,
         metrics.disk_spill_bytes AS disk_spill_bytes, metrics.input_bytes AS input_bytes,
         metrics.input_records AS input_records, metrics.output_bytes AS output_bytes,
         metrics.output_records AS output_records,
         metrics.shuffle_local_bytes + metrics.shuffle_remote_bytes AS shuffle_read_bytes,
         metrics.shuffle_records_read AS shuffle_read_records, metrics.shuffle_write_bytes AS shuffle_write_bytes,
         metrics.shuffle_records_written AS shuffle_write_records
  FROM task_attempts WHERE status = 'SUCCESS'),
u AS (
  UNPIVOT t ON duration, run_ms, gc_ms, scheduler_delay, deserialize_ms, result_bytes, peak_memory_bytes,
     memory_spill_bytes, disk_spill_bytes, input_bytes, input_records, output_bytes, output_records,
     shuffle_read_bytes, shuffle_read_records, shuffle_write_bytes, shuffle_write_records
  INTO NAME metric VALUE value),
r AS (
  SELECT app_id, attempt_id, stage_id, stage_attempt, metric, CAST(value AS DOUBLE) AS value,
         row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt, metric ORDER BY value) - 1 AS i,
         count(*) OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt, metric) AS n
  FROM u),
qs AS (SELECT unnest([0.05, 0.25, 0.5, 0.75, 0.95]) AS quantile),
q AS (
  SELECT r.app_id, r.attempt_id, r.stage_id, r.stage_attempt, r.metric, qs.quantile, r.value,
         regexp_extract(r.metric, '^(input|output|shuffle_read|shuffle_write)_(bytes|records)$', 1) AS grp
  FROM r JOIN qs ON r.i = least(floor(qs.quantile * r.n), r.n - 1)),
shown AS (
  SELECT DISTINCT app_id, attempt_id, stage_id, stage_attempt, grp FROM q
  WHERE grp <> '' AND ends_with(metric, '_bytes') AND value > 0)
SELECT q.app_id, q.attempt_id, q.stage_id, q.stage_attempt, q.metric, q.quantile, q.value
FROM q LEFT JOIN shown USING (app_id, attempt_id, stage_id, stage_attempt, grp)
WHERE q.grp = '' OR shown.grp IS NOT NULL
"""
