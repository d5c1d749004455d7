"""Failure, loss and waste analysis over tasks and executors.

These jobs answer the questions that follow a bad run: which executors were
lost and what they took with them, why task attempts failed, how much work
speculative copies threw away, and whether tasks ran far from their data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT, STAGE
from runlens.history import RunHistory

# Executor removal reasons that are part of a normal run.
ORDERLY_REMOVALS = ("Application finished", "Executor killed by driver.")
# Locality levels from nearest to farthest; NO_PREF tasks have no data to be near to.
LOCALITY_LEVELS = ("PROCESS_LOCAL", "NODE_LOCAL", "NO_PREF", "RACK_LOCAL", "ANY")


def executor_losses(spark: SparkSession, source) -> DataFrame:
    """Per attempt and removal reason, executors lost abnormally and the tasks they failed."""
    h = RunHistory.of(spark, source)
    ex = h.table("run_executors").where(
        (F.col("executor_id") != "driver") & F.col("remove_reason").isNotNull()
        & ~F.col("remove_reason").isin(*ORDERLY_REMOVALS))
    return ex.groupBy(*ATTEMPT, "remove_reason").agg(
        F.count(F.lit(1)).alias("n_executors"),
        F.sum("failed_tasks").cast("long").alias("failed_tasks"),
        F.sum("total_tasks").cast("long").alias("total_tasks"))


def task_failure_causes(spark: SparkSession, source) -> DataFrame:
    """Per attempt and error class, failed or killed task attempts and the stages hit."""
    h = RunHistory.of(spark, source)
    t = h.table("task_attempts").where(F.col("status").isin("FAILED", "KILLED"))
    cause = F.coalesce(F.nullif(F.regexp_extract("error_message", r"^([A-Za-z0-9_.$]+)", 1), F.lit("")),
                       F.lit("unknown"))
    return t.groupBy(*ATTEMPT, cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == "KILLED").alias("n_killed"),
        F.count_distinct("stage_id", "stage_attempt").alias("n_stages"))


def speculation_waste(spark: SparkSession, source) -> DataFrame:
    """Per stage attempt, speculative copies that ended killed and the run time they used."""
    h = RunHistory.of(spark, source)
    t = h.table("task_attempts").where(F.col("metrics").isNotNull())
    wasted = F.col("speculative") & (F.col("status") == "KILLED")
    agg = t.groupBy(*STAGE).agg(
        F.count_if(F.col("speculative")).alias("n_speculative"),
        F.count_if(wasted).alias("n_wasted"),
        F.coalesce(F.sum(F.when(wasted, F.col("metrics.run_ms"))), F.lit(0)).cast("long").alias("wasted_run_ms"),
        F.sum("metrics.run_ms").cast("long").alias("run_ms"))
    return agg.where(F.col("n_speculative") > 0).withColumn(
        "wasted_share", F.try_divide(F.col("wasted_run_ms").cast("double"),
                                     F.nullif("run_ms", F.lit(0)).cast("double")))


def task_locality(spark: SparkSession, source) -> DataFrame:
    """Per stage attempt, task attempts at each locality level and the share run on another node than their data."""
    h = RunHistory.of(spark, source)
    t = h.table("task_attempts")
    counts = [F.count_if(F.col("locality") == lvl).alias(lvl.lower()) for lvl in LOCALITY_LEVELS]
    agg = t.groupBy(*STAGE).agg(F.count(F.lit(1)).alias("n_tasks"), *counts)
    return agg.withColumn("remote_share", F.try_divide(
        (F.col("rack_local") + F.col("any")).cast("double"), F.col("n_tasks").cast("double")))


# A task is slow on its host when it takes more than this multiple of its stage median.
SLOW_TASK_FACTOR = 2.0


def failed_stage_reasons(spark: SparkSession, source) -> DataFrame:
    """Per attempt and failure reason (its first line), failed stage attempts and the jobs they failed."""
    h = RunHistory.of(spark, source)
    st = h.table("run_stages").where(F.col("status") == "FAILED").select(
        *STAGE, F.coalesce(F.nullif(F.trim(F.substring_index("failure_reason", "\n", 1)), F.lit("")),
                           F.lit("unknown")).alias("reason"))
    jobs = h.table("run_jobs").where(F.col("status") == "FAILED").select(
        *ATTEMPT, "job_id", F.explode(F.array_distinct("stage_ids")).alias("stage_id"))
    j = st.join(jobs, ATTEMPT + ["stage_id"], "left")
    return j.groupBy(*ATTEMPT, "reason").agg(
        F.count_distinct("stage_id", "stage_attempt").alias("n_stage_attempts"),
        F.array_sort(F.collect_set("stage_id")).alias("stage_ids"),
        F.count_distinct("job_id").alias("n_failed_jobs"))


def slow_hosts(spark: SparkSession, source) -> DataFrame:
    """Per attempt and host, successful tasks slower than twice their stage median."""
    from runlens.operators.diagnostics import _durations, stage_duration_quantiles
    h = RunHistory.of(spark, source)
    med = stage_duration_quantiles(h).select(*STAGE, "p50_ms")
    d = _durations(h).join(med, STAGE)
    slow = (F.col("p50_ms") > 0) & (F.col("duration_ms") > F.col("p50_ms") * SLOW_TASK_FACTOR)
    agg = d.groupBy(*ATTEMPT, "host").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.count_if(slow).alias("n_slow"),
        F.count_distinct(F.when(slow, F.struct("stage_id", "stage_attempt"))).alias("n_stages_slow"))
    return agg.withColumn("slow_share", F.try_divide(F.col("n_slow").cast("double"),
                                                     F.col("n_tasks").cast("double")))


# Expected-result SQL (DuckDB) stating what the jobs above return.
EXECUTOR_LOSSES_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, remove_reason, count(*) AS n_executors,
       CAST(sum(failed_tasks) AS BIGINT) AS failed_tasks, CAST(sum(total_tasks) AS BIGINT) AS total_tasks
FROM run_executors
WHERE executor_id <> 'driver' AND remove_reason IS NOT NULL
  AND remove_reason NOT IN ('Application finished', 'Executor killed by driver.')
GROUP BY 1, 2, 3
"""

TASK_FAILURE_CAUSES_SQL = """
WITH t AS (SELECT DISTINCT * FROM task_attempts WHERE status IN ('FAILED', 'KILLED'))
SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
       coalesce(nullif(regexp_extract(error_message, '^([A-Za-z0-9_.$]+)', 1), ''), 'unknown') AS cause,
       count(*) AS n_attempts, count(*) FILTER (WHERE status = 'KILLED') AS n_killed,
       count(DISTINCT (stage_id, stage_attempt)) AS n_stages
FROM t GROUP BY 1, 2, 3
"""

SPECULATION_WASTE_SQL = """
WITH t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id, stage_attempt,
                  speculative, status, metrics.run_ms AS r
           FROM task_attempts WHERE metrics IS NOT NULL),
a AS (SELECT app_id, attempt_id, stage_id, stage_attempt,
             count(*) FILTER (WHERE speculative) AS n_speculative,
             count(*) FILTER (WHERE speculative AND status = 'KILLED') AS n_wasted,
             CAST(coalesce(sum(r) FILTER (WHERE speculative AND status = 'KILLED'), 0) AS BIGINT) AS wasted_run_ms,
             CAST(sum(r) AS BIGINT) AS run_ms
      FROM t GROUP BY ALL)
SELECT *, wasted_run_ms / nullif(run_ms, 0) AS wasted_share FROM a WHERE n_speculative > 0
"""

TASK_LOCALITY_SQL = """
WITH t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id, stage_attempt,
                  locality FROM task_attempts)
SELECT app_id, attempt_id, stage_id, stage_attempt, count(*) AS n_tasks,
       count(*) FILTER (WHERE locality = 'PROCESS_LOCAL') AS process_local,
       count(*) FILTER (WHERE locality = 'NODE_LOCAL') AS node_local,
       count(*) FILTER (WHERE locality = 'NO_PREF') AS no_pref,
       count(*) FILTER (WHERE locality = 'RACK_LOCAL') AS rack_local,
       count(*) FILTER (WHERE locality = 'ANY') AS any,
       count(*) FILTER (WHERE locality IN ('RACK_LOCAL', 'ANY')) / count(*) AS remote_share
FROM t GROUP BY ALL
"""


FAILED_STAGE_REASONS_SQL = """
WITH st AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt,
                   coalesce(nullif(trim(split_part(failure_reason, chr(10), 1)), ''), 'unknown') AS reason
            FROM run_stages WHERE status = 'FAILED'),
j AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, job_id, unnest(stage_ids) AS stage_id
      FROM run_jobs WHERE status = 'FAILED')
SELECT st.app_id, st.attempt_id, st.reason, count(DISTINCT (st.stage_id, st.stage_attempt)) AS n_stage_attempts,
       list_sort(list_distinct(list(st.stage_id))) AS stage_ids, count(DISTINCT j.job_id) AS n_failed_jobs
FROM st LEFT JOIN j ON j.app_id = st.app_id AND j.attempt_id = st.attempt_id AND j.stage_id = st.stage_id
GROUP BY 1, 2, 3
"""


def _slow_hosts_sql() -> str:
    from runlens.operators.diagnostics import _SUCCESS_DURATIONS
    return _SUCCESS_DURATIONS + """
, x AS (SELECT t.*, q.p50 > 0 AND t.d > 2 * q.p50 AS slow
        FROM t JOIN q USING (app_id, attempt_id, stage_id, stage_attempt))
SELECT app_id, attempt_id, host, count(*) AS n_tasks, count(*) FILTER (WHERE slow) AS n_slow,
       count(DISTINCT (stage_id, stage_attempt)) FILTER (WHERE slow) AS n_stages_slow,
       count(*) FILTER (WHERE slow) / count(*) AS slow_share
FROM x GROUP BY 1, 2, 3
"""


SLOW_HOSTS_SQL = _slow_hosts_sql()
