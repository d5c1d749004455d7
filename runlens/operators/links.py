"""Links between entities: job to stages and SQL execution to jobs.

The service returns id lists; here they are exploded and equi-joined, so one
job lists for every execution of the fleet replaces a request per execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT
from runlens.history import RunHistory


def job_ids_union(succeeded: Column, failed: Column, running: Column) -> Column:
    """Sorted distinct union of three id lists; a null list counts as empty."""
    empty = F.array().cast("array<int>")
    return F.array_sort(F.array_distinct(F.concat(
        F.coalesce(succeeded, empty), F.coalesce(failed, empty), F.coalesce(running, empty))))


def job_stages(spark: SparkSession, source) -> DataFrame:
    """Every attempt of each stage that a job lists; unknown stage ids are dropped."""
    h = RunHistory.of(spark, source)
    listed = h.table("run_jobs").select(
        *ATTEMPT, "job_id", F.explode(F.array_distinct("stage_ids")).alias("stage_id"))
    stages = h.table("run_stages").select(*ATTEMPT, "stage_id", "stage_attempt", "status",
                                          "num_tasks", "executor_run_ms")
    return listed.join(stages, ATTEMPT + ["stage_id"]).select(
        *ATTEMPT, "job_id", "stage_id", "stage_attempt", "status", "num_tasks",
        "executor_run_ms")


def sql_job_ids(spark: SparkSession, source) -> DataFrame:
    """Per SQL execution, the sorted distinct union of its job id lists."""
    h = RunHistory.of(spark, source)
    return h.table("sql_runs").select(
        *ATTEMPT, "execution_id",
        job_ids_union(F.col("success_job_ids"), F.col("failed_job_ids"),
                      F.col("running_job_ids")).alias("job_ids"))


def sql_jobs(spark: SparkSession, source) -> DataFrame:
    """The jobs of each SQL execution; ids with no job row are dropped."""
    h = RunHistory.of(spark, source)
    ids = sql_job_ids(spark, h).select(*ATTEMPT, "execution_id",
                                       F.explode("job_ids").alias("job_id"))
    jobs = h.table("run_jobs").select(*ATTEMPT, "job_id", "status", "submit_ms", "complete_ms")
    return ids.join(jobs, ATTEMPT + ["job_id"]).select(
        *ATTEMPT, "execution_id", "job_id", "status", "submit_ms", "complete_ms")


def link_coverage(spark: SparkSession, source) -> DataFrame:
    """Found versus referenced ids for execution→job and job→stage links."""
    h = RunHistory.of(spark, source)
    sql_refs = sql_job_ids(spark, h).select(
        *ATTEMPT, F.lit("sql_jobs").alias("link"), F.col("execution_id").alias("owner_id"),
        F.explode_outer("job_ids").alias("ref_id"))
    job_refs = h.table("run_jobs").select(
        *ATTEMPT, F.lit("job_stages").alias("link"),
        F.col("job_id").cast("long").alias("owner_id"),
        F.explode_outer(F.array_distinct("stage_ids")).alias("ref_id"))
    existing = (h.table("run_jobs").select(*ATTEMPT, F.lit("sql_jobs").alias("link"),
                                           F.col("job_id").alias("ref_id"))
                .unionByName(h.table("run_stages").select(
                    *ATTEMPT, F.lit("job_stages").alias("link"),
                    F.col("stage_id").alias("ref_id")))
                .distinct().withColumn("_found", F.lit(True)))
    refs = sql_refs.unionByName(job_refs).join(existing, ATTEMPT + ["link", "ref_id"], "left")
    agg = refs.groupBy(*ATTEMPT, "link", "owner_id").agg(
        F.count_distinct("ref_id").cast("int").alias("referenced"),
        F.count_distinct(F.when(F.col("_found"), F.col("ref_id"))).cast("int").alias("found"),
        F.array_sort(F.collect_set(F.when(F.col("_found").isNull(), F.col("ref_id"))))
        .alias("missing_ids"))
    state = (F.when(F.col("referenced") == 0, F.lit("none_referenced"))
             .when(F.col("found") == 0, F.lit("none_found"))
             .when(F.col("found") < F.col("referenced"), F.lit("partial"))
             .otherwise(F.lit("complete")))
    return agg.select(*ATTEMPT, "link", "owner_id", "referenced", "found",
                      state.alias("state"), "missing_ids")


# Expected-result SQL (DuckDB) stating what the link queries return.
JOB_STAGES_SQL = """
WITH j AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, job_id,
                  unnest(stage_ids) AS stage_id FROM run_jobs)
SELECT j.app_id, j.attempt_id, j.job_id, j.stage_id, s.stage_attempt, s.status, s.num_tasks,
       s.executor_run_ms
FROM j JOIN run_stages s ON s.app_id = j.app_id AND coalesce(s.attempt_id, '') = j.attempt_id
                        AND s.stage_id = j.stage_id
"""

SQL_JOB_IDS_SQL = """
SELECT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id,
       list_sort(list_distinct(list_concat(coalesce(success_job_ids, []), coalesce(failed_job_ids, []),
                                           coalesce(running_job_ids, [])))) AS job_ids
FROM sql_runs
"""

SQL_JOBS_SQL = """
WITH e AS (
  SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id,
         unnest(list_concat(coalesce(success_job_ids, []), coalesce(failed_job_ids, []),
                            coalesce(running_job_ids, []))) AS job_id
  FROM sql_runs)
SELECT e.app_id, e.attempt_id, e.execution_id, e.job_id, j.status, j.submit_ms, j.complete_ms
FROM e JOIN run_jobs j ON j.app_id = e.app_id AND coalesce(j.attempt_id, '') = e.attempt_id
                      AND j.job_id = e.job_id
"""

LINK_COVERAGE_SQL = """
WITH refs AS (
  SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, 'sql_jobs' AS link, execution_id AS owner_id,
         unnest(list_concat(coalesce(success_job_ids, []), coalesce(failed_job_ids, []),
                            coalesce(running_job_ids, []))) AS ref_id
  FROM sql_runs
  UNION ALL
  SELECT DISTINCT app_id, coalesce(attempt_id, ''), 'job_stages', job_id, unnest(stage_ids) FROM run_jobs),
owners AS (
  SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, 'sql_jobs' AS link, execution_id AS owner_id
  FROM sql_runs
  UNION ALL
  SELECT DISTINCT app_id, coalesce(attempt_id, ''), 'job_stages', job_id FROM run_jobs),
have AS (
  SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, 'sql_jobs' AS link, job_id AS ref_id FROM run_jobs
  UNION ALL
  SELECT DISTINCT app_id, coalesce(attempt_id, ''), 'job_stages', stage_id FROM run_stages),
j AS (
  SELECT o.app_id, o.attempt_id, o.link, o.owner_id, r.ref_id, h.ref_id IS NOT NULL AS found
  FROM owners o LEFT JOIN refs r USING (app_id, attempt_id, link, owner_id)
  LEFT JOIN have h ON h.app_id = r.app_id AND h.attempt_id = r.attempt_id AND h.link = r.link
    AND h.ref_id = r.ref_id),
g AS (
  SELECT app_id, attempt_id, link, owner_id, CAST(count(DISTINCT ref_id) AS INTEGER) AS referenced,
         CAST(count(DISTINCT ref_id) FILTER (WHERE found) AS INTEGER) AS found,
         list_sort(list_distinct(list(ref_id) FILTER (WHERE NOT found AND ref_id IS NOT NULL))) AS missing_ids
  FROM j GROUP BY ALL)
SELECT app_id, attempt_id, link, owner_id, referenced, found,
       CASE WHEN referenced = 0 THEN 'none_referenced' WHEN found = 0 THEN 'none_found'
            WHEN found < referenced THEN 'partial' ELSE 'complete' END AS state,
       coalesce(missing_ids, []) AS missing_ids
FROM g
"""
