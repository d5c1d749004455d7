"""Diagnostic rules over stages, tasks, executors, settings and table commits.

Each rule returns its measured columns (one row per examined entity, or per
flagged entity where the rule is a filter); :mod:`runlens.operators.findings`
projects them all onto one findings table.  Ratios use ``try_divide`` so a
zero denominator gives null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import config as C
from runlens.functions.keys import ATTEMPT, STAGE
from runlens.functions.quantiles import quantile_columns
from runlens.functions.sizes import GIB, memory_bytes
from runlens.history import RunHistory
from runlens.operators.summaries import settings_by_attempt, successful_tasks


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def gc_severity(share: Column) -> Column:
    """'severe' above 20% GC, 'concern' above 10%, else 'ok'."""
    return (F.when(share > C.GC_SEVERE, F.lit("severe"))
            .when(share > C.GC_CONCERN, F.lit("concern")).otherwise(F.lit("ok")))


def _durations(h: RunHistory) -> DataFrame:
    """Successful tasks with duration, plus the measures straggler causes need."""
    m = "metrics."
    return successful_tasks(h).select(
        *STAGE, "task_id", "executor_id", "host",
        (F.col("finish_ms") - F.col("launch_ms")).alias("duration_ms"),
        (F.col(m + "input_bytes") + F.col(m + "shuffle_local_bytes")
         + F.col(m + "shuffle_remote_bytes")).alias("volume"),
        F.col(m + "gc_ms").alias("gc_ms"), F.col(m + "run_ms").alias("run_ms"))


def stage_duration_quantiles(h: RunHistory) -> DataFrame:
    """Per stage attempt: task count, p50, p95 and max of successful durations."""
    def build():
        d = _durations(h)
        q = quantile_columns(d, STAGE, "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95})
        n = d.groupBy(*STAGE).agg(F.count(F.lit(1)).alias("n_tasks"),
                                  F.max("duration_ms").alias("max_ms"))
        return n.join(q, STAGE, "left")
    return h.stored("stage_duration_quantiles", build)


def task_skew(spark: SparkSession, source) -> DataFrame:
    """Stage attempts graded by task duration skew, p95 over p50."""
    h = RunHistory.of(spark, source)
    q = stage_duration_quantiles(h)
    skew = ratio(F.col("p95_ms"), F.col("p50_ms"))
    return q.select(
        *STAGE, "n_tasks", F.col("p50_ms").cast("long").alias("p50_ms"),
        F.col("p95_ms").cast("long").alias("p95_ms"), F.col("max_ms").cast("long").alias("max_ms"),
        skew.alias("skew_ratio"), ratio(F.col("max_ms"), F.col("p50_ms")).alias("max_ratio"),
        F.when(skew > C.SKEW_SEVERE, F.lit("severe")).when(skew > C.SKEW_MODERATE, F.lit("moderate"))
        .otherwise(F.lit("ok")).alias("severity"))


def executor_gc_pressure(spark: SparkSession, source) -> DataFrame:
    """Executors whose GC time is a large share of their task time."""
    h = RunHistory.of(spark, source)
    ex = h.table("run_executors").where(F.col("total_duration_ms") > 0)
    share = ratio(F.col("total_gc_ms"), F.col("total_duration_ms"))
    return ex.select(*ATTEMPT, "executor_id", "total_gc_ms", "total_duration_ms",
                     share.alias("gc_share"), gc_severity(share).alias("severity"))


def stage_gc_pressure(spark: SparkSession, source) -> DataFrame:
    """Per stage attempt, median GC time and GC share of run time."""
    h = RunHistory.of(spark, source)
    t = successful_tasks(h).select(*STAGE, F.col("metrics.gc_ms").alias("gc_ms"),
                                   F.col("metrics.run_ms").alias("run_ms"))
    p50 = quantile_columns(t, STAGE, "gc_ms", {"gc_p50_ms": 0.5})
    sums = t.groupBy(*STAGE).agg(F.sum("gc_ms").alias("gc_ms"), F.sum("run_ms").alias("run_ms"))
    share = ratio(F.col("gc_ms"), F.col("run_ms"))
    return sums.join(p50, STAGE, "left").select(
        *STAGE, F.col("gc_p50_ms").cast("long").alias("gc_p50_ms"), "gc_ms", "run_ms",
        share.alias("gc_share"), gc_severity(share).alias("severity"))


def shuffle_overhead(spark: SparkSession, source) -> DataFrame:
    """Stage attempts whose shuffle volume exceeds twice their input."""
    h = RunHistory.of(spark, source)
    st = h.table("run_stages")
    shuffle = F.col("shuffle_read_bytes") + F.col("shuffle_write_bytes")
    return st.select(
        *STAGE, "input_bytes", shuffle.alias("shuffle_bytes"),
        ratio(shuffle, F.col("input_bytes")).alias("ratio"),
        ((shuffle > F.col("input_bytes") * C.SHUFFLE_OVER_INPUT) & (F.col("input_bytes") > 0))
        .alias("flagged"),
        ((F.col("input_bytes") == 0) & (shuffle > 0)).alias("no_input_shuffle"))


def tasks_with_metrics(h: RunHistory) -> DataFrame:
    """Distinct task attempts that reported metrics (running tasks have none)."""
    return h.table("task_attempts").where(F.col("metrics").isNotNull())


def shuffle_fetch_wait(spark: SparkSession, source, threshold: float = C.FETCH_WAIT_SHARE) -> DataFrame:
    """Stage attempts whose shuffle fetch wait is a large share of run time."""
    h = RunHistory.of(spark, source)
    agg = tasks_with_metrics(h).groupBy(*STAGE).agg(
        F.sum("metrics.shuffle_fetch_wait_ms").alias("fetch_wait_ms"),
        F.sum("metrics.run_ms").alias("run_ms"))
    share = ratio(F.col("fetch_wait_ms"), F.col("run_ms"))
    return agg.select(*STAGE, "fetch_wait_ms", "run_ms", share.alias("share"),
                      F.coalesce(share > threshold, F.lit(False)).alias("flagged"))


def spill(spark: SparkSession, source) -> DataFrame:
    """Stage attempts that spilled; any disk spill is severe."""
    h = RunHistory.of(spark, source)
    st = h.table("run_stages").where((F.col("memory_spill_bytes") > 0)
                                     | (F.col("disk_spill_bytes") > 0))
    return st.select(*STAGE, "memory_spill_bytes", "disk_spill_bytes",
                     F.when(F.col("disk_spill_bytes") > 0, F.lit("severe"))
                     .otherwise(F.lit("pressure")).alias("severity"))


def stragglers(spark: SparkSession, source) -> DataFrame:
    """Successful tasks lasting more than five times their stage attempt's median."""
    h = RunHistory.of(spark, source)
    return _straggler_rows(h).select(
        *ATTEMPT, "task_id", "stage_id", "stage_attempt", "executor_id", "host", "duration_ms",
        "p50_ms", "ratio")


def _straggler_rows(h: RunHistory) -> DataFrame:
    """Stragglers with their volume, GC and run time, computed once per history."""
    def build():
        med = stage_duration_quantiles(h).select(*STAGE, "p50_ms")
        d = _durations(h).join(med, STAGE)
        slow = d.where((F.col("p50_ms") > 0)
                       & (F.col("duration_ms") > F.col("p50_ms") * C.STRAGGLER_FACTOR))
        return slow.withColumns({"p50_ms": F.col("p50_ms").cast("long"),
                                 "ratio": ratio(F.col("duration_ms"), F.col("p50_ms"))})
    return h.derived("straggler_rows", build)


def straggler_causes(spark: SparkSession, source) -> DataFrame:
    """Stragglers per host and likely cause: data skew, slow host or GC."""
    h = RunHistory.of(spark, source)
    vol_med = quantile_columns(_durations(h), STAGE, "volume", {"volume_p50": 0.5})
    s = _straggler_rows(h).join(vol_med, STAGE, "left")
    per_host = s.groupBy(*ATTEMPT, "host").agg(F.count(F.lit(1)).alias("_on_host"))
    s = s.join(per_host, ATTEMPT + ["host"])
    causes = F.array_compact(F.array(
        F.when(F.col("volume") > F.col("volume_p50") * C.STRAGGLER_SKEW_FACTOR, F.lit("data_skew")),
        F.when(F.col("_on_host") >= C.STRAGGLER_SLOW_HOST, F.lit("slow_host")),
        F.when(F.col("gc_ms") > F.col("run_ms") * C.STRAGGLER_GC_SHARE, F.lit("gc"))))
    causes = F.when(F.size(causes) > 0, causes).otherwise(F.array(F.lit("unknown")))
    return (s.select(*ATTEMPT, "host", F.explode(causes).alias("cause"))
            .groupBy(*ATTEMPT, "host", "cause").agg(F.count(F.lit(1)).alias("n")))


def shuffle_partition_sizing(spark: SparkSession, source) -> DataFrame:
    """Shuffle bytes per partition against a 128 MiB target, with a suggested count."""
    h = RunHistory.of(spark, source)
    return h.derived("shuffle_partition_sizing", lambda: _partition_sizing(h))


def _partition_sizing(h: RunHistory) -> DataFrame:
    st = h.table("run_stages").where((F.col("shuffle_read_bytes") > 0) & (F.col("num_tasks") > 0))
    conf = settings_by_attempt(h, {"_parts": "spark.sql.shuffle.partitions"})
    per = F.col("shuffle_read_bytes") / F.col("num_tasks")
    return st.join(conf, ATTEMPT, "left").select(
        *STAGE, per.alias("bytes_per_partition"),
        F.when(per > C.PARTITION_TOO_BIG, F.lit("too_few"))
        .when(per < C.PARTITION_TOO_SMALL, F.lit("too_many")).otherwise(F.lit("ok")).alias("sizing"),
        F.greatest(F.lit(1), F.ceil(F.col("shuffle_read_bytes") / C.PARTITION_TARGET))
        .cast("long").alias("suggested"),
        F.coalesce("_parts", F.lit(C.DEFAULT_SHUFFLE_PARTITIONS)).alias("configured"))


def executor_sizing(spark: SparkSession, source) -> DataFrame:
    """Executor memory per core: below 4 GiB is pressure, above 16 GiB waste."""
    h = RunHistory.of(spark, source)
    s = settings_by_attempt(h, {"_mem": "spark.executor.memory", "_cores": "spark.executor.cores",
                                "_inst": "spark.executor.instances"})
    s = s.where(F.col("_mem").isNotNull() & F.col("_cores").isNotNull())
    mem_gb = memory_bytes(F.col("_mem")) / GIB
    cores = F.col("_cores").try_cast("int")
    per_core = F.try_divide(mem_gb, F.nullif(cores, F.lit(0)).cast("double"))
    return s.select(
        *ATTEMPT, mem_gb.alias("executor_memory_gb"), cores.alias("executor_cores"),
        per_core.alias("gb_per_core"),
        F.when(per_core < C.MEMORY_PER_CORE_LOW, F.lit("pressure"))
        .when(per_core > C.MEMORY_PER_CORE_HIGH, F.lit("waste")).otherwise(F.lit("ok")).alias("verdict"),
        (mem_gb * F.col("_inst").try_cast("double")).alias("total_memory_gb"))


def serializer_check(spark: SparkSession, source) -> DataFrame:
    """Attempts using the Java serializer, including when none is set."""
    h = RunHistory.of(spark, source)
    s = settings_by_attempt(h, {"_ser": "spark.serializer"})
    ser = F.coalesce("_ser", F.lit(C.JAVA_SERIALIZER))
    return s.select(*ATTEMPT, ser.alias("serializer"),
                    ser.endswith("JavaSerializer").alias("flagged"))


def dynamic_allocation_setting(h: RunHistory) -> DataFrame:
    """Per attempt, the dynamic allocation setting trimmed and lower-cased."""
    s = settings_by_attempt(h, {"_dyn": "spark.dynamicAllocation.enabled"})
    return s.select(*ATTEMPT, F.lower("_dyn").alias("_dyn"))


def dynamic_allocation_check(spark: SparkSession, source) -> DataFrame:
    """Dynamic allocation setting per attempt with the executors that ran no task."""
    h = RunHistory.of(spark, source)
    ex = h.table("run_executors").groupBy(*ATTEMPT).agg(
        F.count_if(F.col("executor_id") != "driver").alias("n_executors"),
        F.count_if((F.col("executor_id") != "driver") & (F.col("total_tasks") == 0))
        .alias("idle_executors"))
    return ex.join(dynamic_allocation_setting(h), ATTEMPT, "left").select(
        *ATTEMPT, F.coalesce("_dyn", F.lit("false")).alias("dynamic_allocation"),
        "n_executors", "idle_executors")


def large_partition(spark: SparkSession, source) -> DataFrame:
    """Stage attempts whose largest single task moved more than 5 GiB."""
    h = RunHistory.of(spark, source)
    m = "metrics."
    agg = tasks_with_metrics(h).groupBy(*STAGE).agg(
        F.max(m + "input_bytes").alias("input"), F.max(m + "output_bytes").alias("output"),
        F.max(F.col(m + "shuffle_local_bytes") + F.col(m + "shuffle_remote_bytes")).alias("shuffle_read"),
        F.max(m + "shuffle_write_bytes").alias("shuffle_write"))
    kinds = ["input", "output", "shuffle_read", "shuffle_write"]
    largest = F.greatest(*[F.col(k) for k in kinds])
    kind = F.when(F.col("input") == largest, F.lit("input"))
    for k in kinds[1:]:
        kind = kind.when(F.col(k) == largest, F.lit(k))
    return (agg.withColumn("largest_bytes", largest).where(F.col("largest_bytes") > C.LARGE_PARTITION)
            .select(*STAGE, "largest_bytes", kind.alias("kind")))


def wasted_cores(spark: SparkSession, source) -> DataFrame:
    """Attempts whose executors sat idle for more than half their core time."""
    h = RunHistory.of(spark, source)
    ends = h.attempts().select(*ATTEMPT, F.col("end_ms").alias("_end"),
                               F.col("last_updated_ms").alias("_upd"))
    ex = h.table("run_executors").where(F.col("executor_id") != "driver").join(ends, ATTEMPT, "left")
    life = F.greatest(F.lit(0), F.coalesce("remove_ms", "_end", "_upd") - F.col("add_ms"))
    agg = ex.groupBy(*ATTEMPT).agg(
        F.sum(F.col("total_cores") * life).cast("long").alias("capacity_ms"),
        F.sum("total_duration_ms").cast("long").alias("task_ms"))
    idle = 1 - ratio(F.col("task_ms"), F.col("capacity_ms"))
    return agg.join(dynamic_allocation_setting(h), ATTEMPT, "left").select(
        *ATTEMPT, "capacity_ms", "task_ms", idle.alias("idle_rate"),
        F.coalesce(idle > C.IDLE_CORES, F.lit(False)).alias("flagged"),
        F.coalesce("_dyn", F.lit("false")).alias("dynamic_allocation"))


def executor_memory(spark: SparkSession, source) -> DataFrame:
    """Executor heap peak against the configured heap, with a suggested size."""
    h = RunHistory.of(spark, source)
    peak = (h.table("run_executors").where(F.col("executor_id") != "driver")
            .groupBy(*ATTEMPT).agg(F.max(F.when(F.col("peak_heap_bytes") > 0,
                                                F.col("peak_heap_bytes"))).alias("peak_bytes")))
    heap = settings_by_attempt(h, {"_mem": "spark.executor.memory"}).select(
        *ATTEMPT, memory_bytes(F.col("_mem")).cast("long").alias("heap_bytes"))
    j = peak.join(heap, ATTEMPT).where(F.col("peak_bytes").isNotNull()
                                       & F.col("heap_bytes").isNotNull())
    use = ratio(F.col("peak_bytes"), F.col("heap_bytes"))
    return j.select(
        *ATTEMPT, "peak_bytes", "heap_bytes", use.alias("use"),
        F.when(use < C.HEAP_LOW, F.lit("over")).when(use > C.HEAP_HIGH, F.lit("under"))
        .otherwise(F.lit("ok")).alias("verdict"),
        F.when(use < C.HEAP_LOW, F.ceil(F.col("peak_bytes") * C.HEAP_HEADROOM))
        .when(use > C.HEAP_HIGH, F.ceil(F.col("heap_bytes") * C.HEAP_HEADROOM))
        .cast("long").alias("suggested_bytes"))


def driver_memory(spark: SparkSession, source) -> DataFrame:
    """Driver heap peak against its maximum; flagged above 95%."""
    h = RunHistory.of(spark, source)
    d = h.table("run_executors").where((F.col("executor_id") == "driver")
                                       & (F.col("peak_heap_bytes") > 0)
                                       & (F.col("max_heap_bytes") > 0))
    use = ratio(F.col("peak_heap_bytes"), F.col("max_heap_bytes"))
    return d.select(*ATTEMPT, "peak_heap_bytes", "max_heap_bytes", use.alias("use"),
                    (use > C.DRIVER_HEAP_HIGH).alias("flagged"))


def inefficient_replace(spark: SparkSession, source) -> DataFrame:
    """Copy-on-write replace commits rewriting many files to change few records."""
    h = RunHistory.of(spark, source)
    c = h.table("table_commits").where(
        (F.col("operation") == "ReplaceData") & (F.col("files_before") > 0)
        & (F.col("records_before") > 0) & F.col("files_replaced").isNotNull()
        & F.col("records_changed").isNotNull())
    files = ratio(F.col("files_replaced"), F.col("files_before"))
    records = ratio(F.col("records_changed"), F.col("records_before"))
    return (c.select(*ATTEMPT, "execution_id", "node_id", "table_name",
                     files.alias("files_share"), records.alias("records_share"))
            .where((F.col("files_share") > C.REPLACE_FILES_SHARE)
                   & (F.col("records_share") < C.REPLACE_RECORDS_SHARE)))


def bulk_replace(spark: SparkSession, source) -> DataFrame:
    """Table commits that replace more than 60% of the table's files."""
    h = RunHistory.of(spark, source)
    c = h.table("table_commits").where((F.col("files_before") > 0)
                                       & F.col("files_replaced").isNotNull())
    share = ratio(F.col("files_replaced"), F.col("files_before"))
    return (c.select(*ATTEMPT, "execution_id", "node_id", "table_name", "operation",
                     share.alias("share"))
            .where(F.col("share") > C.BULK_REPLACE_SHARE))


# Expected-result SQL (DuckDB) stating what the rules return.  Task rules read the
# distinct task rows; quantiles take the element at min(floor(q * n), n - 1).
_SUCCESS_DURATIONS = """
WITH t AS (
  SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id, stage_attempt,
         executor_id, host, finish_ms - launch_ms AS d
  FROM task_attempts WHERE status = 'SUCCESS'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt ORDER BY d) - 1 AS i,
         count(*) OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt) AS n
  FROM t WHERE d IS NOT NULL),
p AS (
  SELECT app_id, attempt_id, stage_id, stage_attempt,
         max(CASE WHEN i = least(floor(0.5 * n), n - 1) THEN d END) AS p50,
         max(CASE WHEN i = least(floor(0.95 * n), n - 1) THEN d END) AS p95
  FROM r GROUP BY ALL),
q AS (
  SELECT app_id, attempt_id, stage_id, stage_attempt, count(*) AS n_tasks, max(d) AS mx,
         any_value(p.p50) AS p50, any_value(p.p95) AS p95
  FROM t LEFT JOIN p USING (app_id, attempt_id, stage_id, stage_attempt) GROUP BY ALL)
"""

TASK_SKEW_SQL = _SUCCESS_DURATIONS + """
SELECT app_id, attempt_id, stage_id, stage_attempt, n_tasks, p50 AS p50_ms, p95 AS p95_ms, mx AS max_ms,
       p95 / nullif(p50, 0) AS skew_ratio, mx / nullif(p50, 0) AS max_ratio,
       CASE WHEN p95 / nullif(p50, 0) > 10 THEN 'severe'
            WHEN p95 / nullif(p50, 0) > 3 THEN 'moderate' ELSE 'ok' END AS severity
FROM q
"""

STRAGGLERS_SQL = _SUCCESS_DURATIONS + """
SELECT t.app_id, t.attempt_id, t.task_id, t.stage_id, t.stage_attempt, t.executor_id, t.host,
       t.d AS duration_ms, q.p50 AS p50_ms, t.d / q.p50 AS ratio
FROM t JOIN q USING (app_id, attempt_id, stage_id, stage_attempt)
WHERE q.p50 > 0 AND t.d > 5 * q.p50
"""

EXECUTOR_GC_PRESSURE_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, executor_id, total_gc_ms, total_duration_ms,
       total_gc_ms / total_duration_ms AS gc_share,
       CASE WHEN total_gc_ms / total_duration_ms > 0.2 THEN 'severe'
            WHEN total_gc_ms / total_duration_ms > 0.1 THEN 'concern' ELSE 'ok' END AS severity
FROM run_executors WHERE total_duration_ms > 0
"""

SHUFFLE_OVERHEAD_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, input_bytes,
       shuffle_read_bytes + shuffle_write_bytes AS shuffle_bytes,
       (shuffle_read_bytes + shuffle_write_bytes) / nullif(input_bytes, 0) AS ratio,
       shuffle_read_bytes + shuffle_write_bytes > 2 * input_bytes AND input_bytes > 0 AS flagged,
       input_bytes = 0 AND shuffle_read_bytes + shuffle_write_bytes > 0 AS no_input_shuffle
FROM run_stages
"""

SPILL_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, memory_spill_bytes,
       disk_spill_bytes, CASE WHEN disk_spill_bytes > 0 THEN 'severe' ELSE 'pressure' END AS severity
FROM run_stages WHERE memory_spill_bytes > 0 OR disk_spill_bytes > 0
"""

SHUFFLE_FETCH_WAIT_SQL = """
WITH t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id,
                  stage_attempt, metrics.shuffle_fetch_wait_ms AS w, metrics.run_ms AS r
           FROM task_attempts WHERE metrics IS NOT NULL)
SELECT app_id, attempt_id, stage_id, stage_attempt, sum(w) AS fetch_wait_ms, sum(r) AS run_ms,
       sum(w) / nullif(sum(r), 0) AS share, coalesce(sum(w) / nullif(sum(r), 0) > 0.1, false) AS flagged
FROM t GROUP BY ALL
"""

LARGE_PARTITION_SQL = """
WITH t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id,
                  stage_attempt, metrics.input_bytes AS i, metrics.output_bytes AS o,
                  metrics.shuffle_local_bytes + metrics.shuffle_remote_bytes AS sr,
                  metrics.shuffle_write_bytes AS sw
           FROM task_attempts WHERE metrics IS NOT NULL),
m AS (SELECT app_id, attempt_id, stage_id, stage_attempt, max(i) AS i, max(o) AS o, max(sr) AS sr,
             max(sw) AS sw FROM t GROUP BY ALL)
SELECT app_id, attempt_id, stage_id, stage_attempt, greatest(i, o, sr, sw) AS largest_bytes,
       CASE greatest(i, o, sr, sw) WHEN i THEN 'input' WHEN o THEN 'output' WHEN sr THEN 'shuffle_read'
            ELSE 'shuffle_write' END AS kind
FROM m WHERE greatest(i, o, sr, sw) > 5368709120
"""

DRIVER_MEMORY_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, peak_heap_bytes, max_heap_bytes,
       peak_heap_bytes / max_heap_bytes AS use, peak_heap_bytes / max_heap_bytes > 0.95 AS flagged
FROM run_executors WHERE executor_id = 'driver' AND peak_heap_bytes > 0 AND max_heap_bytes > 0
"""

INEFFICIENT_REPLACE_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id, node_id, table_name,
       files_replaced / files_before AS files_share, records_changed / records_before AS records_share
FROM table_commits
WHERE operation = 'ReplaceData' AND files_before > 0 AND records_before > 0
  AND files_replaced IS NOT NULL AND records_changed IS NOT NULL
  AND files_replaced / files_before > 0.3 AND records_changed / records_before < 0.3
"""

BULK_REPLACE_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id, node_id, table_name, operation,
       files_replaced / files_before AS share
FROM table_commits
WHERE files_before > 0 AND files_replaced IS NOT NULL AND files_replaced / files_before > 0.6
"""

SERIALIZER_CHECK_SQL = """
WITH s AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
         max(CASE WHEN scope = 'spark' AND key = 'spark.serializer' THEN trim(value) END) AS v
  FROM env_properties GROUP BY 1, 2)
SELECT app_id, attempt_id, coalesce(v, 'org.apache.spark.serializer.JavaSerializer') AS serializer,
       ends_with(coalesce(v, 'org.apache.spark.serializer.JavaSerializer'), 'JavaSerializer') AS flagged
FROM s
"""

DYNAMIC_ALLOCATION_CHECK_SQL = """
WITH s AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
         max(CASE WHEN scope = 'spark' AND key = 'spark.dynamicAllocation.enabled'
                  THEN lower(trim(value)) END) AS v
  FROM env_properties GROUP BY 1, 2),
e AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
         count(*) FILTER (WHERE executor_id <> 'driver') AS n_executors,
         count(*) FILTER (WHERE executor_id <> 'driver' AND total_tasks = 0) AS idle_executors
  FROM run_executors GROUP BY 1, 2)
SELECT e.app_id, e.attempt_id, coalesce(s.v, 'false') AS dynamic_allocation, n_executors, idle_executors
FROM e LEFT JOIN s USING (app_id, attempt_id)
"""

STAGE_GC_PRESSURE_SQL = """
WITH t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id,
                  stage_attempt, metrics.gc_ms AS g, metrics.run_ms AS r
           FROM task_attempts WHERE status = 'SUCCESS'),
k AS (SELECT *, row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt ORDER BY g) - 1 AS i,
             count(g) OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt) AS n
      FROM t WHERE g IS NOT NULL),
p AS (SELECT app_id, attempt_id, stage_id, stage_attempt,
             max(CASE WHEN i = least(floor(0.5 * n), n - 1) THEN g END) AS gc_p50_ms FROM k GROUP BY ALL),
s AS (SELECT app_id, attempt_id, stage_id, stage_attempt, sum(g) AS gc_ms, sum(r) AS run_ms FROM t GROUP BY ALL)
SELECT s.app_id, s.attempt_id, s.stage_id, s.stage_attempt, p.gc_p50_ms, s.gc_ms, s.run_ms,
       s.gc_ms / nullif(s.run_ms, 0) AS gc_share,
       CASE WHEN s.gc_ms / nullif(s.run_ms, 0) > 0.2 THEN 'severe'
            WHEN s.gc_ms / nullif(s.run_ms, 0) > 0.1 THEN 'concern' ELSE 'ok' END AS severity
FROM s LEFT JOIN p USING (app_id, attempt_id, stage_id, stage_attempt)
"""

# Bytes of a memory setting: trimmed, suffix k/m/g/t in powers of 1024, a bare number is MiB.
_MEMORY_BYTES_SQL = """
CASE WHEN regexp_matches(lower(trim({v})), '^[0-9]+[kmgt]?$') THEN
  CAST(regexp_extract(lower(trim({v})), '^([0-9]+)', 1) AS DOUBLE) *
  CASE right(lower(trim({v})), 1) WHEN 'k' THEN 1024 WHEN 'm' THEN 1048576 WHEN 'g' THEN 1073741824
       WHEN 't' THEN 1099511627776 ELSE 1048576 END END"""

_SETTINGS_CTE = """
WITH s AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
         max(CASE WHEN scope = 'spark' AND key = 'spark.executor.memory' THEN trim(value) END) AS mem,
         max(CASE WHEN scope = 'spark' AND key = 'spark.executor.cores' THEN trim(value) END) AS cores,
         max(CASE WHEN scope = 'spark' AND key = 'spark.executor.instances' THEN trim(value) END) AS inst,
         max(CASE WHEN scope = 'spark' AND key = 'spark.sql.shuffle.partitions' THEN trim(value) END) AS parts,
         max(CASE WHEN scope = 'spark' AND key = 'spark.dynamicAllocation.enabled'
                  THEN lower(trim(value)) END) AS dyn
  FROM env_properties GROUP BY 1, 2)
"""

EXECUTOR_SIZING_SQL = _SETTINGS_CTE + f"""
, g AS (SELECT app_id, attempt_id, ({_MEMORY_BYTES_SQL.format(v='mem')}) / 1073741824 AS gb,
               TRY_CAST(cores AS INTEGER) AS c, TRY_CAST(inst AS DOUBLE) AS i
        FROM s WHERE mem IS NOT NULL AND cores IS NOT NULL)
SELECT app_id, attempt_id, gb AS executor_memory_gb, c AS executor_cores, gb / nullif(c, 0) AS gb_per_core,
       CASE WHEN gb / nullif(c, 0) < 4 THEN 'pressure' WHEN gb / nullif(c, 0) > 16 THEN 'waste' ELSE 'ok' END
         AS verdict,
       gb * i AS total_memory_gb
FROM g
"""

EXECUTOR_MEMORY_SQL = _SETTINGS_CTE + f"""
, p AS (SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
               max(CASE WHEN peak_heap_bytes > 0 THEN peak_heap_bytes END) AS peak
        FROM run_executors WHERE executor_id <> 'driver' GROUP BY 1, 2),
h AS (SELECT app_id, attempt_id, CAST({_MEMORY_BYTES_SQL.format(v='mem')} AS BIGINT) AS heap FROM s),
j AS (SELECT p.app_id, p.attempt_id, peak, heap, peak / heap AS use
      FROM p JOIN h USING (app_id, attempt_id) WHERE peak IS NOT NULL AND heap IS NOT NULL)
SELECT app_id, attempt_id, peak AS peak_bytes, heap AS heap_bytes, use,
       CASE WHEN use < 0.7 THEN 'over' WHEN use > 0.95 THEN 'under' ELSE 'ok' END AS verdict,
       CAST(CASE WHEN use < 0.7 THEN ceil(peak * 1.2) WHEN use > 0.95 THEN ceil(heap * 1.2) END AS BIGINT)
         AS suggested_bytes
FROM j
"""

WASTED_CORES_SQL = _SETTINGS_CTE + """
, c AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, coalesce(attempt_id, '')
                               ORDER BY fetched_at DESC, last_updated_ms DESC NULLS LAST) AS rn
  FROM app_attempts),
e AS (SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
             CASE WHEN end_ms = -1 THEN NULL ELSE end_ms END AS end_ms, last_updated_ms FROM c WHERE rn = 1),
x AS (
  SELECT r.app_id, coalesce(r.attempt_id, '') AS attempt_id,
         CAST(sum(r.total_cores * greatest(0, coalesce(r.remove_ms, e.end_ms, e.last_updated_ms) - r.add_ms))
              AS BIGINT) AS capacity_ms,
         CAST(sum(r.total_duration_ms) AS BIGINT) AS task_ms
  FROM run_executors r LEFT JOIN e ON e.app_id = r.app_id AND e.attempt_id = coalesce(r.attempt_id, '')
  WHERE r.executor_id <> 'driver' GROUP BY 1, 2)
SELECT x.app_id, x.attempt_id, capacity_ms, task_ms, 1 - task_ms / nullif(capacity_ms, 0) AS idle_rate,
       coalesce(1 - task_ms / nullif(capacity_ms, 0) > 0.5, false) AS flagged,
       coalesce(s.dyn, 'false') AS dynamic_allocation
FROM x LEFT JOIN s USING (app_id, attempt_id)
"""

SHUFFLE_PARTITION_SIZING_SQL = _SETTINGS_CTE + """
SELECT st.app_id, coalesce(st.attempt_id, '') AS attempt_id, stage_id, stage_attempt,
       shuffle_read_bytes / num_tasks AS bytes_per_partition,
       CASE WHEN shuffle_read_bytes / num_tasks > 268435456 THEN 'too_few'
            WHEN shuffle_read_bytes / num_tasks < 16777216 THEN 'too_many' ELSE 'ok' END AS sizing,
       CAST(greatest(1, ceil(shuffle_read_bytes / 134217728)) AS BIGINT) AS suggested,
       coalesce(s.parts, '200') AS configured
FROM run_stages st LEFT JOIN s ON s.app_id = st.app_id AND s.attempt_id = coalesce(st.attempt_id, '')
WHERE shuffle_read_bytes > 0 AND num_tasks > 0
"""

STRAGGLER_CAUSES_SQL = _SUCCESS_DURATIONS + """
, v AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id, stage_attempt,
               metrics.input_bytes + metrics.shuffle_local_bytes + metrics.shuffle_remote_bytes AS vol,
               metrics.gc_ms AS gc, metrics.run_ms AS run
        FROM task_attempts WHERE status = 'SUCCESS'),
vr AS (SELECT *, row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt ORDER BY vol) - 1 AS i,
              count(*) OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt) AS n
       FROM v WHERE vol IS NOT NULL),
vm AS (SELECT app_id, attempt_id, stage_id, stage_attempt,
              max(CASE WHEN i = least(floor(0.5 * n), n - 1) THEN vol END) AS med FROM vr GROUP BY ALL),
s AS (SELECT t.app_id, t.attempt_id, t.task_id, t.stage_id, t.stage_attempt, t.host
      FROM t JOIN q USING (app_id, attempt_id, stage_id, stage_attempt) WHERE q.p50 > 0 AND t.d > 5 * q.p50),
h AS (SELECT app_id, attempt_id, host, count(*) AS on_host FROM s GROUP BY ALL),
c AS (SELECT s.app_id, s.attempt_id, s.host,
             list_filter([CASE WHEN v.vol > 2 * vm.med THEN 'data_skew' END,
                          CASE WHEN h.on_host >= 2 THEN 'slow_host' END,
                          CASE WHEN v.gc > 0.2 * v.run THEN 'gc' END], lambda x: x IS NOT NULL) AS causes
      FROM s JOIN v USING (app_id, attempt_id, stage_id, stage_attempt, task_id)
      LEFT JOIN vm USING (app_id, attempt_id, stage_id, stage_attempt)
      JOIN h USING (app_id, attempt_id, host)),
x AS (SELECT app_id, attempt_id, host, unnest(CASE WHEN len(causes) > 0 THEN causes ELSE ['unknown'] END) AS cause
      FROM c)
SELECT app_id, attempt_id, host, cause, count(*) AS n FROM x GROUP BY ALL
"""
