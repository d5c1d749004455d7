"""What executors and tasks do over time: per minute of an attempt, and per day, user and application.

A time is never spread over one row per minute.  Each interval adds its part of
its first and last slot, and notes where its full slots begin and end; a running
sum over the slots where anything begins or ends gives all others.  An interval of
a month costs as much as one of a second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT, STAGE
from runlens.functions.sizes import GIB, memory_bytes
from runlens.history import RunHistory
from runlens.operators.summaries import settings_by_attempt

MINUTE = 60_000
DAY = 86_400_000
HOUR = 3_600_000.0


def attempt_ends(h: RunHistory) -> DataFrame:
    """Per attempt, the latest time known of it; it stands in for ends that are missing."""
    seen = [h.table("app_attempts").select(*ATTEMPT, F.greatest("end_ms", "last_updated_ms").alias("ms")),
            h.table("run_executors").select(*ATTEMPT, F.col("remove_ms").alias("ms")),
            h.table("task_attempts").select(*ATTEMPT, F.greatest("launch_ms", "finish_ms").alias("ms"))]
    return h.stored("attempt_ends", lambda: seen[0].union(seen[1]).union(seen[2]).groupBy(*ATTEMPT).agg(F.max("ms").alias("last_ms")))


def busy_intervals(h: RunHistory) -> DataFrame:
    """Times that executors (``kind`` executor) live and that tasks run (task) and wait (wait).

    ``cores`` are an executor's; ``lost`` marks tasks that failed or were killed.
    A task's first try waits from the submission of its stage attempt.
    """
    ends = attempt_ends(h)
    executors = h.table("run_executors").where("executor_id != 'driver'").select(
        *ATTEMPT, F.lit("executor").alias("kind"), F.col("add_ms").alias("start_ms"), F.col("remove_ms").alias("end_ms"),
        F.coalesce("total_cores", F.lit(0)).cast("long").alias("cores"), F.lit(False).alias("lost"))
    tasks = h.table("task_attempts")
    lost = F.coalesce(F.col("status").isin("FAILED", "KILLED"), F.lit(False))
    runs = tasks.select(*ATTEMPT, F.lit("task"), "launch_ms", "finish_ms", F.lit(0).cast("long"), lost)
    submitted = h.table("run_stages").where("submit_ms is not null").select(*STAGE, "submit_ms")
    waits = tasks.where("task_attempt = 0 and not speculative").join(submitted, STAGE).select(
        *ATTEMPT, F.lit("wait"), "submit_ms", "launch_ms", F.lit(0).cast("long"), F.lit(False))
    found = executors.union(runs).union(waits).join(ends, ATTEMPT, "left")
    return found.withColumn("end_ms", F.coalesce("end_ms", "last_ms")).where("end_ms > start_ms").drop("last_ms")


def per_slot(intervals: DataFrame, keys: list[str], length: int, weights: dict[str, Column], alive: dict[str, Column]) -> DataFrame:
    """Per key and slot of ``length`` ms, from its first to its last interval: sums of time and counts of intervals.

    ``weights`` name columns that sum weight times milliseconds inside the slot,
    ``alive`` those that add up their weight for every interval that touches it.
    Returns ``slot`` (its first millisecond) beside them; slots between without
    any interval have zeros.
    """
    first, last = F.floor(F.col("start_ms") / length), F.floor((F.col("end_ms") - 1) / length)
    first, last = first.cast("long"), last.cast("long")
    names = [*weights, *alive]

    def edge(slot: Column, part: Column, full: int, lives: int) -> Column:
        """Time inside one slot, and by how much the number of full slots and of living intervals changes there."""
        return F.struct(slot.alias("slot"), *[(w * part).alias(f"part_{n}") for n, w in weights.items()],
                        *[(w * full).alias(f"level_{n}") for n, w in weights.items()], *[(w * lives).alias(f"level_{n}") for n, w in alive.items()])
    whole = first == last
    opened = edge(first, F.when(whole, F.col("end_ms") - F.col("start_ms")).otherwise((first + 1) * length - F.col("start_ms")), 0, 1)
    closed = edge(last, F.when(whole, 0).otherwise(F.col("end_ms") - last * length), 0, 0)
    spans = [opened, closed, edge(last + 1, F.lit(0), 0, -1), F.when(~whole, edge(first + 1, F.lit(0), 1, 0)), F.when(~whole, edge(last, F.lit(0), -1, 0))]
    edges = intervals.select(*keys, F.explode(F.array_compact(F.array(*spans))).alias("e")).select(*keys, "e.*")
    sums = edges.groupBy(*keys, "slot").agg(*[F.sum(c).alias(c) for c in edges.columns if c not in (*keys, "slot")])

    order = Window.partitionBy(*keys).orderBy("slot")  # at most one row per slot of the attempt's life
    running = sums.select(*keys, "slot", F.lead("slot").over(order).alias("next"), *[f"part_{n}" for n in weights],
                          *[F.sum(f"level_{n}").over(order).alias(f"level_{n}") for n in names])
    slots = running.where("next is not null").select("*", F.explode(F.sequence("slot", F.col("next") - 1)).alias("at"))
    return slots.select(*keys, (F.col("at") * length).alias("slot"),
                        *[(F.when(F.col("at") == F.col("slot"), F.col(f"part_{n}")).otherwise(0) + F.col(f"level_{n}") * length).cast("long").alias(n)
                          for n in weights], *[F.col(f"level_{n}").cast("long").alias(n) for n in alive])


def executor_timeline(spark: SparkSession, source) -> DataFrame:
    """Per minute of each attempt: executors alive, their core time, and the time that tasks run and wait."""
    h = RunHistory.of(spark, source)
    kind = F.col("kind")
    found = per_slot(busy_intervals(h), ATTEMPT, MINUTE, {
        "core_ms": F.col("cores"), "task_ms": (kind == "task").cast("long"), "waiting_ms": (kind == "wait").cast("long")},
        {"executors": (kind == "executor").cast("long")})
    return found.select(*ATTEMPT, F.col("slot").alias("minute_ms"), "executors", "core_ms", "task_ms", "waiting_ms")


def cluster_usage(spark: SparkSession, source) -> DataFrame:
    """Core, memory and task hours per UTC day, user and application name, with the hours lost to failed and killed tasks."""
    h = RunHistory.of(spark, source)
    kind = F.col("kind")
    days = per_slot(busy_intervals(h).where("kind != 'wait'"), ATTEMPT, DAY, {
        "core_ms": F.col("cores"), "executor_ms": (kind == "executor").cast("long"), "task_ms": (kind == "task").cast("long"),
        "lost_ms": F.col("lost").cast("long")}, {"alive": F.lit(1).cast("long")}).where("alive > 0")
    owner = h.table("app_attempts").groupBy(*ATTEMPT).agg(F.min_by(
        F.struct("spark_user", "app_name"), F.struct(-F.unix_micros("fetched_at"), "spark_user", "app_name")).alias("o")).select(
        *ATTEMPT, F.col("o.spark_user").alias("spark_user"), F.lower(F.trim("o.app_name")).alias("app_name"))
    heap = settings_by_attempt(h, {"_mem": "spark.executor.memory"}).select(*ATTEMPT, (memory_bytes(F.col("_mem")) / GIB).alias("gib"))
    hours = {"core_hours": F.col("core_ms"), "memory_gb_hours": F.col("executor_ms") * F.coalesce("gib", F.lit(1.0)),
             "task_hours": F.col("task_ms"), "lost_hours": F.col("lost_ms")}
    return days.join(owner, ATTEMPT, "left").join(heap, ATTEMPT, "left").groupBy(
        F.date_from_unix_date((F.col("slot") / DAY).cast("int")).alias("usage_date"),
        F.coalesce("spark_user", F.lit("")).alias("spark_user"), F.coalesce("app_name", F.lit("")).alias("app_name")).agg(
        F.count(F.lit(1)).alias("n_attempts"), *[(F.sum(ms) / HOUR).alias(name) for name, ms in hours.items()])


# Expected-result SQL (DuckDB): every interval is compared with every minute that it touches.
EXECUTOR_TIMELINE_SQL = """
WITH ends AS (
  SELECT app_id, attempt_id, max(ms) AS last_ms FROM (
    SELECT app_id, coalesce(attempt_id, '') AS attempt_id, greatest(end_ms, last_updated_ms) AS ms FROM app_attempts
    UNION ALL SELECT app_id, coalesce(attempt_id, ''), remove_ms FROM run_executors
    UNION ALL SELECT app_id, coalesce(attempt_id, ''), greatest(launch_ms, finish_ms) FROM task_attempts) GROUP BY ALL),
t AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, task_id, stage_id, stage_attempt, task_attempt, speculative, launch_ms, finish_ms
      FROM task_attempts),
i0 AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id, 'e' AS kind, add_ms AS s, remove_ms AS f, total_cores AS cores
  FROM (SELECT DISTINCT app_id, attempt_id, executor_id, add_ms, remove_ms, total_cores FROM run_executors) WHERE executor_id <> 'driver'
  UNION ALL SELECT app_id, attempt_id, 't', launch_ms, finish_ms, 0 FROM t
  UNION ALL SELECT t.app_id, t.attempt_id, 'w', st.submit_ms, t.launch_ms, 0 FROM t
    JOIN (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, stage_id, stage_attempt, submit_ms FROM run_stages) st
      USING (app_id, attempt_id, stage_id, stage_attempt)
    WHERE t.task_attempt = 0 AND NOT t.speculative AND st.submit_ms IS NOT NULL),
i AS (SELECT app_id, attempt_id, kind, cores, s, coalesce(f, last_ms) AS f FROM i0 LEFT JOIN ends USING (app_id, attempt_id)
      WHERE coalesce(f, last_ms) > s),
m AS (SELECT *, unnest(range(s // 60000, (f - 1) // 60000 + 1)) * 60000 AS minute_ms FROM i),
p AS (SELECT *, least(f, minute_ms + 60000) - greatest(s, minute_ms) AS ms FROM m),
g AS (SELECT app_id, attempt_id, minute_ms, count(*) FILTER (WHERE kind = 'e') AS executors, sum(cores * ms) AS core_ms,
             coalesce(sum(ms) FILTER (WHERE kind = 't'), 0) AS task_ms, coalesce(sum(ms) FILTER (WHERE kind = 'w'), 0) AS waiting_ms
      FROM p GROUP BY ALL),
r AS (SELECT app_id, attempt_id, unnest(minutes) AS minute_ms
      FROM (SELECT app_id, attempt_id, range(min(minute_ms), max(minute_ms) + 1, 60000) AS minutes FROM g GROUP BY app_id, attempt_id))
SELECT app_id, attempt_id, minute_ms, coalesce(executors, 0) AS executors, CAST(coalesce(core_ms, 0) AS BIGINT) AS core_ms,
       CAST(coalesce(task_ms, 0) AS BIGINT) AS task_ms, CAST(coalesce(waiting_ms, 0) AS BIGINT) AS waiting_ms
FROM r LEFT JOIN g USING (app_id, attempt_id, minute_ms)
"""
