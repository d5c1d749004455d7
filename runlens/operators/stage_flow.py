"""How stages depend on each other: the longest chain of a job, and who reads a stage's shuffle output.

Both questions are answered from the event logs, where every stage names its
parents.  A job's graph is worked out inside one row, a list of its stages; only
edges and per-stage totals are shuffled, never tasks of a whole attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT
from runlens.history import RunHistory
from runlens.operators.entities import _events_sql, build_stages, jobs_table, parsed, tasks_table

_INFO = "STRUCT<`Stage ID`: INT, `Number of Tasks`: INT, `Parent IDs`: ARRAY<INT>>"
STAGE_INFO_JSON = f"`Stage Info` {_INFO}, `Stage Infos` ARRAY<{_INFO}>"
SUBMITTED = "SparkListenerStageSubmitted"
WITH_STAGE_INFO = (SUBMITTED, "SparkListenerStageCompleted", "SparkListenerJobStart")


def stage_infos(h: RunHistory) -> DataFrame:
    """Every mention of a stage in the logs, stored once: its id, task count and parents, and whether it was submitted."""
    def build():
        p = parsed(h, WITH_STAGE_INFO, STAGE_INFO_JSON)
        infos = F.array_compact(F.concat(F.array("p.`Stage Info`"), F.coalesce("p.`Stage Infos`", F.array())))
        return p.select(*ATTEMPT, (F.col("event") == SUBMITTED).alias("submitted"), F.explode(infos).alias("i")).select(
            *ATTEMPT, "submitted", F.col("i.`Stage ID`").alias("stage_id"), F.col("i.`Number of Tasks`").alias("num_tasks"),
            F.coalesce("i.`Parent IDs`", F.array().cast("array<int>")).alias("parents")).distinct()
    return h.stored("stage_infos_from_logs", build)


def stage_parents(h: RunHistory) -> DataFrame:
    """Per stage, the ids of all its parents."""
    return (stage_infos(h).select(*ATTEMPT, "stage_id", F.explode("parents").alias("parent"))
            .groupBy(*ATTEMPT, "stage_id").agg(F.collect_set("parent").alias("parents")))


def longest_chain(stages: Column) -> Column:
    """The heaviest chain of a list of ``struct<id, ms, parents>`` sorted by id, as ``struct<neg, path>``.

    Parents have lower ids than their children, so one pass in order of ids
    finds for every stage the best chain that ends there.  Weights are negated:
    the smallest struct is then the heaviest chain, and among equals the path
    that sorts first.
    """
    def extend(done: Column, s: Column) -> Column:
        alone = F.struct((-s["ms"]).alias("neg"), F.array(s["id"]).alias("path"))
        before = F.filter(done, lambda c: F.array_contains(s["parents"], F.element_at(c["path"], -1)))
        longer = F.transform(before, lambda c: F.struct((c["neg"] - s["ms"]).alias("neg"), F.concat(c["path"], F.array(s["id"])).alias("path")))
        return F.concat(done, F.array(F.array_min(F.concat(F.array(alone), longer))))
    none = F.array().cast("array<struct<neg: bigint, path: array<int>>>")
    return F.array_min(F.aggregate(stages, none, extend))


def job_critical_path(spark: SparkSession, source) -> DataFrame:
    """Per finished job, the time its longest chain of dependent stages needs, and that chain.

    A stage needs as long as its slowest successful task that started during the
    job; more executors can't make the job faster than its longest chain.
    """
    h = RunHistory.of(spark, source)
    jobs = jobs_table(spark, h).where(F.col("complete_ms").isNotNull()).select(
        *ATTEMPT, "job_id", "submit_ms", "complete_ms", F.array_distinct(F.coalesce("stage_ids", F.array().cast("array<int>"))).alias("ids"))
    listed = jobs.select("*", F.explode("ids").alias("stage_id"))
    tasks = tasks_table(spark, h).where("status = 'SUCCESS'").select(*ATTEMPT, "stage_id", "launch_ms", "duration_ms")
    slowest = (listed.drop("ids").join(tasks, [*ATTEMPT, "stage_id"])
               .where(F.col("launch_ms").between(F.col("submit_ms"), F.col("complete_ms")))
               .groupBy(*ATTEMPT, "job_id", "stage_id").agg(F.max("duration_ms").alias("ms")))
    stages = listed.join(slowest, [*ATTEMPT, "job_id", "stage_id"], "left").join(stage_parents(h), [*ATTEMPT, "stage_id"], "left")
    none = F.array().cast("array<int>")
    earlier = F.filter(F.array_intersect(F.coalesce("parents", none), "ids"), lambda p: p < F.col("stage_id"))
    chains = stages.groupBy(*ATTEMPT, "job_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("stage_id").alias("id"), F.greatest(F.coalesce("ms", F.lit(0)), F.lit(0)).cast("long").alias("ms"),
        earlier.alias("parents")))).alias("stages")).select(*ATTEMPT, "job_id", longest_chain(F.col("stages")).alias("chain"))
    wall = F.col("complete_ms") - F.col("submit_ms")
    critical = F.coalesce(-F.col("chain.neg"), F.lit(0)).cast("long")
    return jobs.join(chains, [*ATTEMPT, "job_id"], "left").select(
        *ATTEMPT, "job_id", wall.alias("wall_ms"), critical.alias("critical_ms"),
        F.coalesce("chain.path", none).alias("critical_stage_ids"), F.when(wall > 0, critical / wall).alias("share"))


def shuffle_hotspots(spark: SparkSession, source) -> DataFrame:
    """Stage attempts that write shuffle data, ranked by the bytes that each task of their readers has to fetch."""
    h = RunHistory.of(spark, source)
    submitted = stage_infos(h).where("submitted")
    size = submitted.groupBy(*ATTEMPT, "stage_id").agg(F.max("num_tasks").alias("num_tasks"))
    edges = submitted.select(*ATTEMPT, "stage_id", F.explode("parents").alias("parent")).where("parent != stage_id").distinct()
    readers = edges.join(size, [*ATTEMPT, "stage_id"]).groupBy(*ATTEMPT, F.col("parent").alias("stage_id")).agg(
        F.array_sort(F.collect_list(edges["stage_id"])).alias("reader_stage_ids"), F.sum("num_tasks").alias("reader_tasks"))
    writers = build_stages(spark, h).where("shuffle_write_bytes > 0").select(*ATTEMPT, "stage_id", "stage_attempt", "shuffle_write_bytes")
    found = writers.join(readers, [*ATTEMPT, "stage_id"], "left").select(
        *ATTEMPT, "stage_id", "stage_attempt", "shuffle_write_bytes",
        F.coalesce("reader_stage_ids", F.array().cast("array<int>")).alias("reader_stage_ids"),
        F.coalesce("reader_tasks", F.lit(0)).cast("long").alias("reader_tasks"))
    per_task = F.try_divide(F.col("shuffle_write_bytes").cast("double"), F.nullif("reader_tasks", F.lit(0)).cast("double"))
    order = Window.partitionBy(*ATTEMPT).orderBy(F.desc_nulls_last("bytes_per_reader_task"), F.desc("shuffle_write_bytes"), "stage_id", "stage_attempt")
    return found.withColumn("bytes_per_reader_task", per_task).select(
        *ATTEMPT, F.row_number().over(order).alias("rank"), "stage_id", "stage_attempt", "shuffle_write_bytes",
        "reader_stage_ids", "reader_tasks", "bytes_per_reader_task")


# Expected-result SQL (DuckDB): the same questions over stage infos taken from the log lines.
_INFOS = """
, si AS (
  SELECT app_id, attempt_id, event, json_extract(json, '$."Stage Info"') AS i FROM e
  WHERE event IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted')
  UNION ALL
  SELECT app_id, attempt_id, event, unnest(CAST(json_extract(json, '$."Stage Infos"') AS JSON[])) FROM e WHERE event = 'SparkListenerJobStart'),
pa AS (
  SELECT DISTINCT app_id, attempt_id, event, CAST(json_extract(i, '$."Stage ID"') AS INTEGER) AS stage_id,
         CAST(json_extract(i, '$."Number of Tasks"') AS INTEGER) AS tasks, unnest(CAST(json_extract(i, '$."Parent IDs"') AS INTEGER[])) AS parent
  FROM si)
"""

SHUFFLE_HOTSPOTS_SQL = _events_sql(_INFOS + """
, nt AS (SELECT app_id, attempt_id, CAST(json_extract(i, '$."Stage ID"') AS INTEGER) AS stage_id,
                max(CAST(json_extract(i, '$."Number of Tasks"') AS INTEGER)) AS tasks
         FROM si WHERE event = 'SparkListenerStageSubmitted' GROUP BY ALL),
rd AS (
  SELECT app_id, attempt_id, parent AS stage_id, list_sort(list(stage_id)) AS ids, CAST(sum(tasks) AS BIGINT) AS tasks
  FROM (SELECT DISTINCT app_id, attempt_id, parent, stage_id FROM pa WHERE event = 'SparkListenerStageSubmitted' AND parent <> stage_id)
  JOIN nt USING (app_id, attempt_id, stage_id) GROUP BY ALL),
ends AS (
  SELECT app_id, attempt_id, CAST(json_extract(json, '$."Task Info"."Task ID"') AS BIGINT) AS task_id,
         arg_max(json, (file_index, line_no, log_path)) AS j
  FROM e WHERE event = 'SparkListenerTaskEnd' GROUP BY ALL),
w AS (
  SELECT app_id, attempt_id, CAST(json_extract(j, '$."Stage ID"') AS INTEGER) AS stage_id,
         CAST(json_extract(j, '$."Stage Attempt ID"') AS INTEGER) AS stage_attempt,
         CAST(sum(CAST(json_extract(j, '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"') AS BIGINT)) AS BIGINT) AS bytes
  FROM ends GROUP BY ALL HAVING bytes > 0),
found AS (SELECT w.*, coalesce(ids, []) AS ids, coalesce(tasks, 0) AS tasks, bytes / nullif(tasks, 0) AS per
      FROM w LEFT JOIN rd USING (app_id, attempt_id, stage_id))
SELECT app_id, attempt_id,
       CAST(row_number() OVER (PARTITION BY app_id, attempt_id ORDER BY per DESC NULLS LAST, bytes DESC, stage_id, stage_attempt) AS INTEGER) AS rank,
       stage_id, stage_attempt, bytes AS shuffle_write_bytes, ids AS reader_stage_ids, tasks AS reader_tasks, per AS bytes_per_reader_task
FROM found
""")
