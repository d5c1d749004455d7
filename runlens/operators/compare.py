"""Comparison of benchmark runs.

Runs of the same application name are paired (older baseline, newer
candidate), each run's SQL executions are matched by the benchmark query
named in their description, and per-query speedups, totals, top changes,
configuration and plan differences are computed for every pair in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens import config as C
from runlens.functions.keys import ATTEMPT, STAGE
from runlens.history import RunHistory
from runlens.operators.links import job_ids_union

PAIR = ["baseline_app", "candidate_app"]
# Whole-word benchmark query name: q, one or two digits, optional a or b.
QUERY_PATTERN = r"(?i)(?<![A-Za-z0-9_])(q\d{1,2}[ab]?)(?![A-Za-z0-9_])"
# Settings that change performance: exact keys and key prefixes.
PERFORMANCE_KEYS = ("spark.executor.memory", "spark.executor.cores", "spark.executor.instances",
                    "spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold",
                    "spark.serializer", "spark.plugins")
PERFORMANCE_PREFIXES = ("spark.sql.adaptive.", "spark.gluten.")


def _runs(h: RunHistory) -> DataFrame:
    """Each application's latest attempt with its normalised name."""
    return h.latest_attempts().select(
        "app_id", "attempt_id", "start_ms", "completed",
        F.lower(F.trim("app_name")).alias("name_key"))


def pair_runs(spark: SparkSession, source,
              pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Consecutive completed runs of one application name, older first.

    An explicit list of ``(baseline, candidate)`` application ids replaces
    the default pairing.
    """
    h = RunHistory.of(spark, source)
    runs = _runs(h)
    if pairs is not None:
        given = spark.createDataFrame(list(pairs), "baseline_app string, candidate_app string")
        b = runs.select(F.col("app_id").alias("baseline_app"),
                        F.col("start_ms").alias("baseline_start_ms"), "name_key")
        c = runs.select(F.col("app_id").alias("candidate_app"),
                        F.col("start_ms").alias("candidate_start_ms"))
        return given.join(b, "baseline_app").join(c, "candidate_app").select(
            *PAIR, F.col("name_key").alias("app_name"), "baseline_start_ms", "candidate_start_ms")
    done = runs.where("completed")
    order = Window.partitionBy("name_key").orderBy("start_ms", "app_id")
    lagged = done.select("name_key", "app_id", "start_ms",
                         F.lag("app_id").over(order).alias("baseline_app"),
                         F.lag("start_ms").over(order).alias("baseline_start_ms"))
    return lagged.where(F.col("baseline_app").isNotNull()).select(
        "baseline_app", F.col("app_id").alias("candidate_app"), F.col("name_key").alias("app_name"),
        "baseline_start_ms", F.col("start_ms").alias("candidate_start_ms"))


def query_name(description: Column) -> Column:
    """The benchmark query a description names (``q14a``), lower-cased; null if none."""
    q = F.regexp_extract(description, QUERY_PATTERN, 1)
    return F.when(q != "", F.lower(q))


def query_runs(spark: SparkSession, source, policy: str = "first_success") -> DataFrame:
    """One run per benchmark query and attempt: first successful or fastest."""
    h = RunHistory.of(spark, source)
    return h.stored(f"query_runs_{policy}", lambda: _query_runs(h, policy))


def _query_runs(h: RunHistory, policy: str) -> DataFrame:
    sql = h.table("sql_runs").withColumn("query", query_name(F.col("description")))
    sql = sql.where(F.col("query").isNotNull())
    ok = F.col("status") == "COMPLETED"
    if policy == "fastest":
        order = F.struct("duration_ms", "submit_ms", "execution_id")
        ok = ok & F.col("duration_ms").isNotNull()
    elif policy == "first_success":
        order = F.struct("submit_ms", "execution_id")
    else:
        raise ValueError(f"unknown policy {policy!r}")
    agg = sql.groupBy(*ATTEMPT, "query").agg(
        F.min_by(F.struct("execution_id", "duration_ms"), F.when(ok, order)).alias("run"),
        F.count(F.lit(1)).alias("n_runs"))
    return agg.where(F.col("run").isNotNull()).select(
        *ATTEMPT, "query", "run.execution_id", "run.duration_ms", "n_runs")


def chosen_pairs(spark: SparkSession, h: RunHistory, pairs) -> DataFrame:
    """Run pairs given as a table of :func:`pair_runs` or as a list of application ids; by default all."""
    return pairs if isinstance(pairs, DataFrame) else pair_runs(spark, h, pairs)


def _pair_sides(spark: SparkSession, h: RunHistory, pairs) -> DataFrame:
    """Pairs with each side's latest attempt id."""
    p = chosen_pairs(spark, h, pairs)
    latest = h.latest_attempts().select("app_id", "attempt_id")
    return (p.join(latest.withColumnsRenamed({"app_id": "baseline_app", "attempt_id": "b_attempt"}),
                   "baseline_app")
            .join(latest.withColumnsRenamed({"app_id": "candidate_app", "attempt_id": "c_attempt"}),
                  "candidate_app"))


def _side_queries(spark, h, sides: DataFrame, side: str) -> DataFrame:
    app, att = ("baseline_app", "b_attempt") if side == "b" else ("candidate_app", "c_attempt")
    q = query_runs(spark, h).select(
        F.col("app_id").alias(app), F.col("attempt_id").alias(att), "query",
        F.col("execution_id").alias(f"{side}_execution_id"),
        F.col("duration_ms").alias(f"{side}_ms"))
    return sides.select(*PAIR, app, att).join(q, [app, att]).drop(att)


def matched_queries(spark: SparkSession, h: RunHistory, pairs=None) -> DataFrame:
    """Per pair and query, both sides' chosen executions (full outer on query)."""
    sides = _pair_sides(spark, h, pairs)
    b = _side_queries(spark, h, sides, "b")
    c = _side_queries(spark, h, sides, "c")
    j = b.join(c, PAIR + ["query"], "full_outer")
    return j.join(sides.select(*PAIR, "b_attempt", "c_attempt"), PAIR)


def query_speedups(spark: SparkSession, source, pairs=None) -> DataFrame:
    """Per pair and query: durations, speedup, regression factor, delta and status."""
    h = RunHistory.of(spark, source)
    m = matched_queries(spark, h, pairs)
    b, c = F.col("b_ms"), F.col("c_ms")
    # A zero duration on either side makes both ratios null (and the status neutral).
    nonzero = (b != 0) & (c != 0)
    speedup = F.when(nonzero, F.try_divide(b.cast("double"), c.cast("double")))
    back = F.when(nonzero, F.try_divide(c.cast("double"), b.cast("double")))
    matched = F.col("b_execution_id").isNotNull() & F.col("c_execution_id").isNotNull()
    status = (F.when(F.col("c_execution_id").isNull(), F.lit("only_baseline"))
              .when(F.col("b_execution_id").isNull(), F.lit("only_candidate"))
              .when(speedup > C.IMPROVED, F.lit("improved"))
              .when(speedup < C.REGRESSED, F.lit("regressed")).otherwise(F.lit("neutral")))
    return m.select(
        *PAIR, "query", b.alias("baseline_ms"), c.alias("candidate_ms"),
        F.when(matched, speedup).alias("speedup"),
        F.when(matched & (back > 1), back).alias("regression"),
        ((c - b) / 1000.0).alias("delta_s"), status.alias("status"))


def comparison_totals(spark: SparkSession, source, pairs=None) -> DataFrame:
    """Per pair: total times, overall and geometric-mean speedup, counts per status."""
    h = RunHistory.of(spark, source)
    s = query_speedups(spark, h, pairs)
    matched = F.col("baseline_ms").isNotNull() & F.col("candidate_ms").isNotNull()
    agg = s.groupBy(*PAIR).agg(
        F.sum(F.when(matched, F.col("baseline_ms"))).cast("long").alias("total_baseline_ms"),
        F.sum(F.when(matched, F.col("candidate_ms"))).cast("long").alias("total_candidate_ms"),
        F.exp(F.avg(F.when(matched & (F.col("speedup") > 0), F.ln("speedup")))).alias("geomean_speedup"),
        F.count_if(matched & (F.col("status") == "improved")).alias("n_improved"),
        F.count_if(matched & (F.col("status") == "neutral")).alias("n_neutral"),
        F.count_if(matched & (F.col("status") == "regressed")).alias("n_regressed"),
        F.count_if(~matched).alias("n_unmatched"))
    overall = F.try_divide(F.col("total_baseline_ms").cast("double"),
                           F.nullif("total_candidate_ms", F.lit(0)).cast("double"))
    return agg.select(*PAIR, "total_baseline_ms", "total_candidate_ms",
                      overall.alias("overall_speedup"), "geomean_speedup", "n_improved",
                      "n_neutral", "n_regressed", "n_unmatched")


def top_changes(spark: SparkSession, source, n: int = 3, pairs=None) -> DataFrame:
    """Per pair, the top ``n`` regressions and improvements by time delta."""
    h = RunHistory.of(spark, source)
    s = query_speedups(spark, h, pairs).where(F.col("status").isin("regressed", "improved"))
    kind = F.when(F.col("status") == "regressed", F.lit("regression")).otherwise(F.lit("improvement"))
    s = s.withColumn("kind", kind)
    signed = F.when(F.col("kind") == "regression", -F.col("delta_s")).otherwise(F.col("delta_s"))
    rank = F.row_number().over(Window.partitionBy(*PAIR, "kind").orderBy(signed, "query"))
    return (s.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .select(*PAIR, "kind", "rank", "query", "delta_s", "speedup"))


def _plan_counts(h: RunHistory, side: str) -> DataFrame:
    from runlens.plans.tree import effective_plan
    att = "b_attempt" if side == "b" else "c_attempt"
    app = "baseline_app" if side == "b" else "candidate_app"
    nodes = effective_plan(h).where(~F.col("reused"))
    return (nodes.groupBy("app_id", "attempt_id", "execution_id", "node_name")
            .agg(F.count(F.lit(1)).alias(f"{side}_count"))
            .withColumnsRenamed({"app_id": app, "attempt_id": att,
                                 "execution_id": f"{side}_execution_id"}))


def plan_diff(spark: SparkSession, source, pairs=None) -> DataFrame:
    """Per pair and matched query, final-plan operators whose counts changed."""
    h = RunHistory.of(spark, source)
    m = matched_queries(spark, h, pairs).where(
        F.col("b_execution_id").isNotNull() & F.col("c_execution_id").isNotNull())
    b = m.join(_plan_counts(h, "b"), ["baseline_app", "b_attempt", "b_execution_id"]).select(
        *PAIR, "query", "node_name", "b_count")
    c = m.join(_plan_counts(h, "c"), ["candidate_app", "c_attempt", "c_execution_id"]).select(
        *PAIR, "query", "node_name", "c_count")
    j = b.join(c, PAIR + ["query", "node_name"], "full_outer")
    bc, cc = F.coalesce("b_count", F.lit(0)), F.coalesce("c_count", F.lit(0))
    return j.where(bc != cc).select(*PAIR, "query", "node_name", bc.alias("baseline_count"),
                                    cc.alias("candidate_count"))


def _slowest_stages(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Per SQL execution, its slowest stage attempt with shuffle, GC and skew."""
    from runlens.operators.diagnostics import task_skew
    ids = h.table("sql_runs").select(*ATTEMPT, "execution_id", F.explode(job_ids_union(
        F.col("success_job_ids"), F.col("failed_job_ids"), F.col("running_job_ids"))).alias("job_id"))
    stage_ids = h.table("run_jobs").select(*ATTEMPT, "job_id", F.explode("stage_ids").alias("stage_id"))
    per_exec = ids.join(stage_ids, ATTEMPT + ["job_id"]).select(*ATTEMPT, "execution_id", "stage_id")
    stages = per_exec.distinct().join(h.table("run_stages"), ATTEMPT + ["stage_id"])
    stages = stages.join(task_skew(spark, h).select(*STAGE, "skew_ratio"), STAGE, "left")
    stat = F.struct(
        F.col("stage_id"), F.col("executor_run_ms").alias("run_ms"),
        (F.col("shuffle_read_bytes") + F.col("shuffle_write_bytes")).alias("shuffle_bytes"),
        F.try_divide(F.col("jvm_gc_ms").cast("double"),
                     F.nullif("executor_run_ms", F.lit(0)).cast("double")).alias("gc_share"),
        F.col("skew_ratio"))
    order = F.struct(F.col("executor_run_ms"), -F.col("stage_id"), -F.col("stage_attempt"))
    return stages.groupBy(*ATTEMPT, "execution_id").agg(F.max_by(stat, order).alias("s"))


def stage_metric_diff(spark: SparkSession, source, pairs=None) -> DataFrame:
    """Per pair and matched query, each side's slowest stage with skew, shuffle and GC."""
    h = RunHistory.of(spark, source)
    m = matched_queries(spark, h, pairs).where(
        F.col("b_execution_id").isNotNull() & F.col("c_execution_id").isNotNull())
    slow = _slowest_stages(spark, h)
    out = m
    for side, app, att in (("b", "baseline_app", "b_attempt"), ("c", "candidate_app", "c_attempt")):
        s = slow.select(F.col("app_id").alias(app), F.col("attempt_id").alias(att),
                        F.col("execution_id").alias(f"{side}_execution_id"),
                        F.col("s").alias(f"{side}_s"))
        out = out.join(s, [app, att, f"{side}_execution_id"], "left")
    cols = []
    for side, name in (("b", "baseline"), ("c", "candidate")):
        s = f"{side}_s."
        cols += [F.col(s + "stage_id").alias(f"{name}_stage_id"),
                 F.col(s + "run_ms").alias(f"{name}_run_ms"),
                 F.col(s + "shuffle_bytes").alias(f"{name}_shuffle_bytes"),
                 F.col(s + "gc_share").alias(f"{name}_gc_share"),
                 F.col(s + "skew_ratio").alias(f"{name}_skew_ratio")]
    return out.select(*PAIR, "query", *cols)


def config_diff(spark: SparkSession, source, pairs=None) -> DataFrame:
    """Per pair, Spark settings added, removed or changed between the runs."""
    h = RunHistory.of(spark, source)
    sides = _pair_sides(spark, h, pairs)
    props = h.table("env_properties").where(F.col("scope") == "spark").select(
        "app_id", "attempt_id", "key", "value")
    b = sides.join(props.withColumnsRenamed({"app_id": "baseline_app", "attempt_id": "b_attempt",
                                             "value": "baseline_value"}),
                   ["baseline_app", "b_attempt"]).select(*PAIR, "key", "baseline_value")
    c = sides.join(props.withColumnsRenamed({"app_id": "candidate_app", "attempt_id": "c_attempt",
                                             "value": "candidate_value"}),
                   ["candidate_app", "c_attempt"]).select(*PAIR, "key", "candidate_value")
    j = b.join(c, PAIR + ["key"], "full_outer")
    bk = F.col("baseline_value")
    ck = F.col("candidate_value")
    change = (F.when(bk.isNull(), F.lit("added")).when(ck.isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return j.where(~bk.eqNullSafe(ck)).select(*PAIR, "key", "baseline_value", "candidate_value",
                                              change.alias("change"))


def is_performance_key(key: Column) -> Column:
    """Whether a setting key is one that changes performance."""
    cond = key.isin(*PERFORMANCE_KEYS)
    for p in PERFORMANCE_PREFIXES:
        cond = cond | key.startswith(p)
    return cond


def performance_config_diff(spark: SparkSession, source, pairs=None) -> DataFrame:
    """The configuration differences limited to performance settings."""
    return config_diff(spark, source, pairs).where(is_performance_key(F.col("key")))


def compare_summaries(spark: SparkSession, source, pairs=None) -> DataFrame:
    """Per pair, name, duration and job, stage, task and SQL counts side by side."""
    from runlens.operators.summaries import application_summary
    h = RunHistory.of(spark, source)
    sides = _pair_sides(spark, h, pairs)
    s = application_summary(spark, h).select("app_id", "attempt_id", "duration_ms", "n_jobs",
                                             "n_stages", "total_tasks", "n_sql")
    out = sides
    for name, app, att in (("baseline", "baseline_app", "b_attempt"),
                           ("candidate", "candidate_app", "c_attempt")):
        out = out.join(s.select(F.col("app_id").alias(app), F.col("attempt_id").alias(att),
                                F.col("duration_ms").alias(f"{name}_duration_ms"),
                                F.col("n_jobs").alias(f"{name}_jobs"),
                                F.col("n_stages").alias(f"{name}_stages"),
                                F.col("total_tasks").alias(f"{name}_tasks"),
                                F.col("n_sql").alias(f"{name}_sql")), [app, att], "left")
    return out.select(*PAIR, "app_name", "baseline_duration_ms", "candidate_duration_ms",
                      "baseline_jobs", "candidate_jobs", "baseline_stages", "candidate_stages",
                      "baseline_tasks", "candidate_tasks", "baseline_sql", "candidate_sql")


# Advice per comparison case.
ADVICE = {
    "overall_regression": "The candidate is slower overall; start with the top regressions and "
                          "compare their slowest stages for skew, spill and shuffle growth.",
    "mixed_result": "Some queries improved and others regressed; inspect regressions one by one "
                    "before accepting the change.",
    "config_change": "Performance settings differ between the runs; attribute changes to them "
                     "before looking elsewhere.",
    "plan_change": "Physical plans changed for matched queries (join strategy, native offload or "
                   "adaptive decisions); review the plan differences of regressed queries.",
    "no_change": "No regression, configuration or plan change stands out.",
}


def comparison_advice(spark: SparkSession, source, pairs=None) -> DataFrame:
    """Per pair, advice by case: overall regression, mixed result, config or plan change."""
    h = RunHistory.of(spark, source)
    totals = comparison_totals(spark, h, pairs)
    cfg = performance_config_diff(spark, h, pairs).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_config"))
    plans = plan_diff(spark, h, pairs).groupBy(*PAIR).agg(
        F.countDistinct("query").alias("n_plan_queries"))
    base = chosen_pairs(spark, h, pairs)
    j = (base.select(*PAIR).join(totals, PAIR, "left").join(cfg, PAIR, "left")
         .join(plans, PAIR, "left"))
    cases = F.array_compact(F.array(
        F.when(F.least("overall_speedup", "geomean_speedup") < C.REGRESSED,
               F.struct(F.lit("overall_regression").alias("case"),
                        F.format_string("overall speedup %.3f, geometric mean %.3f",
                                        "overall_speedup", "geomean_speedup").alias("evidence"))),
        F.when((F.col("n_improved") > 0) & (F.col("n_regressed") > 0),
               F.struct(F.lit("mixed_result").alias("case"),
                        F.format_string("%d improved, %d regressed", "n_improved",
                                        "n_regressed").alias("evidence"))),
        F.when(F.col("n_config") > 0,
               F.struct(F.lit("config_change").alias("case"),
                        F.format_string("%d performance settings differ", "n_config").alias("evidence"))),
        F.when(F.col("n_plan_queries") > 0,
               F.struct(F.lit("plan_change").alias("case"),
                        F.format_string("%d queries changed plan", "n_plan_queries").alias("evidence")))))
    none = F.array(F.struct(F.lit("no_change").alias("case"), F.lit("").alias("evidence")))
    rows = j.select(*PAIR, F.inline(F.when(F.size(cases) > 0, cases).otherwise(none)))
    advice = F.create_map(*[F.lit(x) for kv in ADVICE.items() for x in kv])
    return rows.select(*PAIR, "case", "evidence", advice[F.col("case")].alias("advice"))


# Expected-result SQL (DuckDB) stating which run of each benchmark query is kept
# (first successful run).
QUERY_RUNS_SQL = """
WITH s AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id, status, submit_ms, duration_ms,
         lower(regexp_extract(description, '(?i)(?:^|[^A-Za-z0-9_])(q[0-9]{1,2}[ab]?)(?:[^A-Za-z0-9_]|$)', 1))
           AS query
  FROM sql_runs),
m AS (SELECT * FROM s WHERE query IS NOT NULL AND query <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY app_id, attempt_id, query
                                   ORDER BY submit_ms, execution_id) AS rn
      FROM m WHERE status = 'COMPLETED'),
n AS (SELECT app_id, attempt_id, query, count(*) AS n_runs FROM m GROUP BY ALL)
SELECT r.app_id, r.attempt_id, r.query, r.execution_id, r.duration_ms, n.n_runs
FROM r JOIN n USING (app_id, attempt_id, query) WHERE rn = 1
"""

# Shared pieces of the comparison SQL: current attempts, pairs of consecutive
# completed runs of one name (each an application's latest attempt), and the
# first successful run of each benchmark query.
_PAIRS_CTE = """
WITH c AS (
  SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id),
         row_number() OVER (PARTITION BY app_id, coalesce(attempt_id, '')
                            ORDER BY fetched_at DESC, last_updated_ms DESC NULLS LAST) AS rn
  FROM app_attempts),
a AS (SELECT app_id, attempt_id, trim(app_name) AS app_name, start_ms, completed FROM c WHERE rn = 1),
l AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY start_ms DESC, attempt_id DESC) AS r FROM a),
latest AS (SELECT app_id, attempt_id, start_ms, completed, lower(trim(app_name)) AS name_key FROM l WHERE r = 1),
lagged AS (
  SELECT lag(app_id) OVER w AS baseline_app, app_id AS candidate_app, name_key AS app_name,
         lag(start_ms) OVER w AS baseline_start_ms, start_ms AS candidate_start_ms
  FROM latest WHERE completed WINDOW w AS (PARTITION BY name_key ORDER BY start_ms, app_id)),
pairs AS (SELECT * FROM lagged WHERE baseline_app IS NOT NULL),
sides AS (
  SELECT p.*, lb.attempt_id AS b_attempt, lc.attempt_id AS c_attempt
  FROM pairs p JOIN latest lb ON lb.app_id = p.baseline_app JOIN latest lc ON lc.app_id = p.candidate_app)
"""

_SPEEDUPS_CTE = _PAIRS_CTE + """
, s AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id, status, submit_ms, duration_ms,
         lower(regexp_extract(description, '(?i)(?:^|[^A-Za-z0-9_])(q[0-9]{1,2}[ab]?)(?:[^A-Za-z0-9_]|$)', 1))
           AS query
  FROM sql_runs),
qr AS (
  SELECT app_id, attempt_id, query, arg_min(execution_id, (submit_ms, execution_id)) AS execution_id,
         arg_min(duration_ms, (submit_ms, execution_id)) AS duration_ms
  FROM s WHERE query <> '' AND status = 'COMPLETED' GROUP BY ALL),
bq AS (SELECT x.baseline_app, x.candidate_app, q.query, q.execution_id AS b_exec, q.duration_ms AS b_ms
       FROM sides x JOIN qr q ON q.app_id = x.baseline_app AND q.attempt_id = x.b_attempt),
cq AS (SELECT x.baseline_app, x.candidate_app, q.query, q.execution_id AS c_exec, q.duration_ms AS c_ms
       FROM sides x JOIN qr q ON q.app_id = x.candidate_app AND q.attempt_id = x.c_attempt),
m AS (SELECT * FROM bq FULL OUTER JOIN cq USING (baseline_app, candidate_app, query)),
sp AS (
  SELECT baseline_app, candidate_app, query, b_ms AS baseline_ms, c_ms AS candidate_ms,
         CASE WHEN b_exec IS NOT NULL AND c_exec IS NOT NULL AND b_ms <> 0 AND c_ms <> 0
              THEN b_ms / c_ms END AS speedup,
         CASE WHEN b_exec IS NOT NULL AND c_exec IS NOT NULL AND b_ms <> 0 AND c_ms <> 0 AND c_ms / b_ms > 1
              THEN c_ms / b_ms END AS regression,
         (c_ms - b_ms) / 1000 AS delta_s,
         CASE WHEN c_exec IS NULL THEN 'only_baseline' WHEN b_exec IS NULL THEN 'only_candidate'
              WHEN b_ms <> 0 AND c_ms <> 0 AND b_ms / c_ms > 1.05 THEN 'improved'
              WHEN b_ms <> 0 AND c_ms <> 0 AND b_ms / c_ms < 0.95 THEN 'regressed' ELSE 'neutral' END AS status
  FROM m)
"""

PAIR_RUNS_SQL = _PAIRS_CTE + """
SELECT baseline_app, candidate_app, app_name, baseline_start_ms, candidate_start_ms FROM pairs
"""

QUERY_SPEEDUPS_SQL = _SPEEDUPS_CTE + "SELECT * FROM sp"

COMPARISON_TOTALS_SQL = _SPEEDUPS_CTE + """
SELECT baseline_app, candidate_app,
       CAST(sum(baseline_ms) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL) AS BIGINT)
         AS total_baseline_ms,
       CAST(sum(candidate_ms) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL) AS BIGINT)
         AS total_candidate_ms,
       sum(baseline_ms) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL)
         / nullif(sum(candidate_ms) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL), 0)
         AS overall_speedup,
       exp(avg(ln(speedup)) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL AND speedup > 0))
         AS geomean_speedup,
       count(*) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL AND status = 'improved')
         AS n_improved,
       count(*) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL AND status = 'neutral')
         AS n_neutral,
       count(*) FILTER (WHERE baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL AND status = 'regressed')
         AS n_regressed,
       count(*) FILTER (WHERE NOT (baseline_ms IS NOT NULL AND candidate_ms IS NOT NULL)) AS n_unmatched
FROM sp GROUP BY 1, 2
"""

TOP_CHANGES_SQL = _SPEEDUPS_CTE + """
, k AS (
  SELECT *, CASE WHEN status = 'regressed' THEN 'regression' ELSE 'improvement' END AS kind
  FROM sp WHERE status IN ('regressed', 'improved')),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY baseline_app, candidate_app, kind
      ORDER BY CASE WHEN kind = 'regression' THEN -delta_s ELSE delta_s END, query) AS INTEGER) AS rank
  FROM k)
SELECT baseline_app, candidate_app, kind, rank, query, delta_s, speedup FROM r WHERE rank <= 3
"""

CONFIG_DIFF_SQL = _PAIRS_CTE + """
, p AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, key, value
        FROM env_properties WHERE scope = 'spark'),
b AS (SELECT x.baseline_app, x.candidate_app, p.key, p.value AS baseline_value
      FROM sides x JOIN p ON p.app_id = x.baseline_app AND p.attempt_id = x.b_attempt),
cc AS (SELECT x.baseline_app, x.candidate_app, p.key, p.value AS candidate_value
       FROM sides x JOIN p ON p.app_id = x.candidate_app AND p.attempt_id = x.c_attempt),
j AS (SELECT * FROM b FULL OUTER JOIN cc USING (baseline_app, candidate_app, key))
SELECT baseline_app, candidate_app, key, baseline_value, candidate_value,
       CASE WHEN baseline_value IS NULL THEN 'added' WHEN candidate_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM j WHERE baseline_value IS DISTINCT FROM candidate_value
"""

PERFORMANCE_CONFIG_DIFF_SQL = "SELECT * FROM (" + CONFIG_DIFF_SQL + """) d
WHERE key IN ('spark.executor.memory', 'spark.executor.cores', 'spark.executor.instances',
              'spark.sql.shuffle.partitions', 'spark.sql.autoBroadcastJoinThreshold', 'spark.serializer',
              'spark.plugins')
   OR starts_with(key, 'spark.sql.adaptive.') OR starts_with(key, 'spark.gluten.')
"""


def _with(*ctes: str) -> str:
    """Join several ``WITH ...`` blocks into one (recursive if any part is)."""
    bodies, recursive = [], False
    for c in ctes:
        c = c.strip()
        if c.startswith("WITH RECURSIVE"):
            recursive, c = True, c[len("WITH RECURSIVE"):]
        elif c.startswith("WITH"):
            c = c[len("WITH"):]
        bodies.append(c.strip().lstrip(","))
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(bodies) + "\n"


def _comparison_sql() -> dict[str, str]:
    from runlens.operators.diagnostics import _SUCCESS_DURATIONS
    from runlens.operators.summaries import APPLICATION_SUMMARY_SQL
    from runlens.plans.rules import _PLAN_CTE
    summary = APPLICATION_SUMMARY_SQL.strip()
    summary_cte = "WITH summary AS (" + summary + ")"
    queries = _SPEEDUPS_CTE
    return {
        "compare_summaries": _with(_PAIRS_CTE, summary_cte) + """
SELECT x.baseline_app, x.candidate_app, x.app_name, b.duration_ms AS baseline_duration_ms,
       c2.duration_ms AS candidate_duration_ms, b.n_jobs AS baseline_jobs, c2.n_jobs AS candidate_jobs,
       b.n_stages AS baseline_stages, c2.n_stages AS candidate_stages, b.total_tasks AS baseline_tasks,
       c2.total_tasks AS candidate_tasks, b.n_sql AS baseline_sql, c2.n_sql AS candidate_sql
FROM sides x
LEFT JOIN summary b ON b.app_id = x.baseline_app AND b.attempt_id = x.b_attempt
LEFT JOIN summary c2 ON c2.app_id = x.candidate_app AND c2.attempt_id = x.c_attempt
""",
        "plan_diff": _with(_PLAN_CTE, queries) + """
, counts AS (SELECT app_id, attempt_id, execution_id, node_name, count(*) AS n FROM kept GROUP BY ALL),
mm AS (SELECT m.*, x.b_attempt, x.c_attempt FROM m JOIN sides x USING (baseline_app, candidate_app)
       WHERE b_exec IS NOT NULL AND c_exec IS NOT NULL),
bc AS (SELECT mm.baseline_app, mm.candidate_app, mm.query, k.node_name, k.n AS b_n FROM mm
       JOIN counts k ON k.app_id = mm.baseline_app AND k.attempt_id = mm.b_attempt AND k.execution_id = mm.b_exec),
cc AS (SELECT mm.baseline_app, mm.candidate_app, mm.query, k.node_name, k.n AS c_n FROM mm
       JOIN counts k ON k.app_id = mm.candidate_app AND k.attempt_id = mm.c_attempt AND k.execution_id = mm.c_exec),
d AS (SELECT * FROM bc FULL OUTER JOIN cc USING (baseline_app, candidate_app, query, node_name))
SELECT baseline_app, candidate_app, query, node_name, coalesce(b_n, 0) AS baseline_count,
       coalesce(c_n, 0) AS candidate_count
FROM d WHERE coalesce(b_n, 0) <> coalesce(c_n, 0)
""",
        "stage_metric_diff": _with(_SUCCESS_DURATIONS, queries) + """
, ids AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id,
                 unnest(list_concat(coalesce(success_job_ids, []), coalesce(failed_job_ids, []),
                                    coalesce(running_job_ids, []))) AS job_id FROM sql_runs),
js AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, job_id, unnest(stage_ids) AS stage_id
       FROM run_jobs),
xs AS (SELECT DISTINCT i.app_id, i.attempt_id, i.execution_id, j.stage_id FROM ids i
       JOIN js j ON j.app_id = i.app_id AND j.attempt_id = i.attempt_id AND j.job_id = i.job_id),
st AS (SELECT xs.app_id, xs.attempt_id, xs.execution_id, s.stage_id, s.stage_attempt, s.executor_run_ms,
              s.shuffle_read_bytes + s.shuffle_write_bytes AS shuffle_bytes,
              s.jvm_gc_ms / nullif(s.executor_run_ms, 0) AS gc_share, q.p95 / nullif(q.p50, 0) AS skew,
              row_number() OVER (PARTITION BY xs.app_id, xs.attempt_id, xs.execution_id
                                 ORDER BY s.executor_run_ms DESC, s.stage_id, s.stage_attempt) AS rn
       FROM xs JOIN run_stages s ON s.app_id = xs.app_id AND coalesce(s.attempt_id, '') = xs.attempt_id
         AND s.stage_id = xs.stage_id
       LEFT JOIN q ON q.app_id = s.app_id AND q.attempt_id = coalesce(s.attempt_id, '')
         AND q.stage_id = s.stage_id AND q.stage_attempt = s.stage_attempt),
slow AS (SELECT * FROM st WHERE rn = 1),
mm AS (SELECT m.*, x.b_attempt, x.c_attempt FROM m JOIN sides x USING (baseline_app, candidate_app)
       WHERE b_exec IS NOT NULL AND c_exec IS NOT NULL)
SELECT mm.baseline_app, mm.candidate_app, mm.query, b.stage_id AS baseline_stage_id,
       b.executor_run_ms AS baseline_run_ms, b.shuffle_bytes AS baseline_shuffle_bytes,
       b.gc_share AS baseline_gc_share, b.skew AS baseline_skew_ratio, c2.stage_id AS candidate_stage_id,
       c2.executor_run_ms AS candidate_run_ms, c2.shuffle_bytes AS candidate_shuffle_bytes,
       c2.gc_share AS candidate_gc_share, c2.skew AS candidate_skew_ratio
FROM mm
LEFT JOIN slow b ON b.app_id = mm.baseline_app AND b.attempt_id = mm.b_attempt AND b.execution_id = mm.b_exec
LEFT JOIN slow c2 ON c2.app_id = mm.candidate_app AND c2.attempt_id = mm.c_attempt AND c2.execution_id = mm.c_exec
""",
    }


COMPARE_SUMMARIES_SQL = _comparison_sql()["compare_summaries"]
PLAN_DIFF_SQL = _comparison_sql()["plan_diff"]
STAGE_METRIC_DIFF_SQL = _comparison_sql()["stage_metric_diff"]
