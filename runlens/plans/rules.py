"""Rules over physical plan nodes.

Unless a rule says otherwise it looks at each execution's effective plan
(the final adaptive plan when one exists, else the initial plan) and skips a
ReusedExchange node and everything below it, because those nodes repeat a
subtree that already ran elsewhere.  Join-input sizes are the exception: a
reused subtree still tells how large a join's input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import config as C
from runlens.functions.keys import ATTEMPT, EXECUTION, PLAN
from runlens.history import RunHistory
from runlens.plans.tree import effective_plan, first_below, join_children, metric, plan_tree

# Nodes that wrap others without doing work of their own.
WRAPPERS = ("AdaptiveSparkPlan", "InputAdapter", "AQEShuffleRead")
# Row-based operators that should have run natively in an offloaded plan.
ROW_FALLBACKS = ("SortMergeJoin", "HashAggregate", "Sort")
# Transitions between columnar (native) and row-based execution.
TRANSITIONS = ("VeloxColumnarToRow", "RowToVeloxColumnar")


def _kept(h: RunHistory) -> DataFrame:
    """Effective plan nodes outside reused subtrees."""
    return effective_plan(h).where(~F.col("reused"))


def _node_key():
    return [*ATTEMPT, "execution_id", "node_id"]


def broadcast_too_large(spark: SparkSession, source) -> DataFrame:
    """Broadcast exchanges whose data size exceeds 1 GiB."""
    h = RunHistory.of(spark, source)
    n = _kept(h).where(F.col("node_name").startswith("BroadcastExchange")
                       | F.col("node_name").startswith("ColumnarBroadcastExchange"))
    return (n.select(*_node_key(), metric("data size").alias("data_size"))
            .where(F.col("data_size") > C.BROADCAST_TOO_LARGE))


def long_filter(spark: SparkSession, source) -> DataFrame:
    """Filter nodes whose condition is longer than 1000 characters."""
    h = RunHistory.of(spark, source)
    n = _kept(h).where(F.col("node_name").startswith("Filter"))
    space = F.instr("detail", " ")
    condition = F.when(space > 0, F.expr("substring(detail, instr(detail, ' ') + 1)")).otherwise(F.lit(""))
    return (n.select(*_node_key(), F.char_length(condition).cast("int").alias("condition_length"))
            .where(F.col("condition_length") > C.LONG_FILTER))


def table_layouts(h: RunHistory) -> DataFrame:
    """The catalog of table layouts: partition, cluster and z-order columns per table."""
    return h.table("table_layouts")


def scanned_table() -> Column:
    """The table that a scan names: the last word of the node's name."""
    return F.element_at(F.split("node_name", " "), -1)


def table_scans(h: RunHistory) -> DataFrame:
    """Scans with their table and the text of their filters."""
    scans = _kept(h).where(F.col("node_name").startswith("Scan ") | F.col("node_name").contains("ScanTransformer"))
    return scans.select(*_node_key(), scanned_table().alias("table_name"),
                        F.concat_ws(" ", F.coalesce(F.col("metadata")["PartitionFilters"], F.lit("")),
                                    F.coalesce(F.col("metadata")["PushedFilters"], F.lit(""))).alias("_filters"))


def filters_on(keys: Column) -> Column:
    """Whether a scan of :func:`table_scans` filters on one of ``keys``."""
    return F.exists(keys, lambda k: F.regexp(F.col("_filters"), F.concat(F.lit(r"(^|[^A-Za-z0-9_])\Q"), k, F.lit(r"\E#"))))


def full_scan(spark: SparkSession, source) -> DataFrame:
    """Scans of partitioned, clustered or z-ordered tables with no filter on those keys."""
    h = RunHistory.of(spark, source)
    empty = F.array().cast("array<string>")
    layouts = table_layouts(h).select(
        "table_name", F.array_distinct(F.concat(
            F.coalesce("partition_cols", empty), F.coalesce("cluster_cols", empty),
            F.coalesce("zorder_cols", empty))).alias("keys")).where(F.size("keys") > 0)
    return table_scans(h).join(layouts, "table_name").where(~filters_on(F.col("keys"))).select(*_node_key(), "table_name", "keys")


def small_files_read(spark: SparkSession, source) -> DataFrame:
    """Scans reading more than 100 files with a mean file size under 3 MiB."""
    h = RunHistory.of(spark, source)
    scans = _kept(h).where(F.col("node_name").startswith("Scan ")).select(
        *_node_key(), "node_name", metric("number of files read").alias("files"),
        metric("size of files read").alias("bytes"))
    mean = F.col("bytes") / F.col("files")
    return (scans.where((F.col("files") > C.SMALL_FILE_COUNT) & (mean < C.SMALL_FILE_MEAN))
            .withColumn("mean_file_bytes", mean))


def small_files_written(spark: SparkSession, source) -> DataFrame:
    """Writes producing more than 100 files with a mean size under 3 MiB."""
    h = RunHistory.of(spark, source)
    w = _kept(h).select(*_node_key(), metric("number of written files").alias("files"),
                        metric("written output").alias("bytes"),
                        metric("number of dynamic part").alias("_parts")).where(F.col("files").isNotNull())
    mean = F.col("bytes") / F.col("files")
    return (w.where((F.col("files") > C.SMALL_FILE_COUNT) & (mean < C.SMALL_FILE_MEAN))
            .select(*_node_key(), "files", "bytes", mean.alias("mean_file_bytes"),
                    F.try_divide(F.col("files").cast("double"),
                                 F.nullif("_parts", F.lit(0)).cast("double")).alias("files_per_partition"),
                    F.greatest(F.lit(1), F.ceil(F.col("bytes") / C.WRITE_FILE_TARGET))
                    .cast("long").alias("suggested_files")))


def _join_inputs(h: RunHistory, names: list[str], metric_name: str) -> DataFrame:
    """Per join (not reused): the metric of the first node below each of its two children."""
    plan = effective_plan(h).withColumn("_v", metric(metric_name))
    owners = join_children(plan, names)
    sides = first_below(plan, owners, "_v", "size")
    return sides.groupBy(*PLAN, "join_id", "join_name").agg(
        F.max(F.when(F.col("child_pos") == 0, F.col("size"))).alias("left"),
        F.max(F.when(F.col("child_pos") == 1, F.col("size"))).alias("right"))


def broadcast_candidates(spark: SparkSession, source) -> DataFrame:
    """Sort-merge joins whose smaller side is small enough to broadcast."""
    h = RunHistory.of(spark, source)
    return h.derived("broadcast_candidates", lambda: _broadcast_candidates(h))


def _broadcast_candidates(h: RunHistory) -> DataFrame:
    j = _join_inputs(h, ["SortMergeJoin"], "data size").where(
        F.col("left").isNotNull() & F.col("right").isNotNull())
    small, large = F.least("left", "right"), F.greatest("left", "right")
    cond = F.lit(False)
    for below, above in C.BROADCAST_RULES:
        c = small < below
        if above is not None:
            c = c & (large > above)
        cond = cond | c
    return j.where(cond).select(*ATTEMPT, "execution_id", F.col("join_id").alias("node_id"),
                                small.alias("small_bytes"), large.alias("large_bytes"))


def large_cross_join(spark: SparkSession, source) -> DataFrame:
    """Nested-loop or Cartesian joins whose input rows multiply past ten billion."""
    h = RunHistory.of(spark, source)
    j = _join_inputs(h, ["BroadcastNestedLoopJoin", "CartesianProduct"], "number of output rows")
    j = j.where(F.col("left").isNotNull() & F.col("right").isNotNull())
    product = F.col("left").cast("decimal(38,0)") * F.col("right").cast("decimal(38,0)")
    return (j.select(*ATTEMPT, "execution_id", F.col("join_id").alias("node_id"),
                     F.col("join_name").alias("node_name"), F.col("left").alias("left_rows"),
                     F.col("right").alias("right_rows"), product.cast("decimal(38,0)").alias("product"))
            .where(F.col("product") > F.lit(C.CROSS_JOIN_ROWS).cast("decimal(38,0)")))


def aqe_effectiveness(spark: SparkSession, source) -> DataFrame:
    """Initial versus final plan of each adaptive execution."""
    h = RunHistory.of(spark, source)
    t = plan_tree(h).where(~F.col("reused"))

    def count(phase, cond):
        return F.count_if((F.col("phase") == phase) & cond)
    name = F.col("node_name")
    exch = name.isin("Exchange", "BroadcastExchange")
    agg = t.groupBy(*EXECUTION).agg(
        F.count_if(F.col("phase") == "initial").alias("_ni"),
        F.count_if(F.col("phase") == "final").alias("_nf"),
        count("initial", name == "SortMergeJoin").alias("initial_smj"),
        count("final", name == "SortMergeJoin").alias("final_smj"),
        count("final", name == "BroadcastHashJoin").alias("final_bhj"),
        count("initial", exch).alias("initial_exchanges"),
        count("final", exch).alias("final_exchanges"),
        (count("final", name == "AQEShuffleRead") > 0).alias("has_shuffle_read"))
    both = agg.where((F.col("_ni") > 0) & (F.col("_nf") > 0))
    return both.select(
        *EXECUTION, "initial_smj", "final_smj", "final_bhj", "initial_exchanges", "final_exchanges",
        F.greatest(F.lit(0), F.col("initial_smj") - F.col("final_smj")).alias("smj_to_bhj"),
        (F.col("final_exchanges") < F.col("initial_exchanges")).alias("fewer_exchanges"),
        "has_shuffle_read")


def _setting(h: RunHistory, key: str, name: str) -> DataFrame:
    p = h.table("env_properties").where((F.col("scope") == "spark") & (F.col("key") == key))
    return p.groupBy(*ATTEMPT).agg(F.max(F.lower(F.trim("value"))).alias(name))


def aqe_opportunities(spark: SparkSession, source) -> DataFrame:
    """Attempts that could gain from adaptive execution, one row per reason."""
    from runlens.operators.diagnostics import shuffle_partition_sizing
    h = RunHistory.of(spark, source)
    off = (_setting(h, "spark.sql.adaptive.enabled", "_v").where(F.col("_v") == "false")
           .select(*ATTEMPT, F.lit("aqe_off").alias("reason"), F.lit(1).cast("long").alias("evidence_count")))
    smj = (broadcast_candidates(spark, h).groupBy(*ATTEMPT).agg(F.count(F.lit(1)).alias("evidence_count"))
           .select(*ATTEMPT, F.lit("small_side_smj").alias("reason"), "evidence_count"))
    coalesce = _setting(h, "spark.sql.adaptive.coalescePartitions.enabled", "_c")
    many = (shuffle_partition_sizing(spark, h).where(F.col("sizing") == "too_many")
            .join(coalesce, ATTEMPT, "left").where(F.coalesce(F.col("_c"), F.lit("")) != "true")
            .groupBy(*ATTEMPT).agg(F.count(F.lit(1)).alias("evidence_count"))
            .select(*ATTEMPT, F.lit("uncoalesced_small_partitions").alias("reason"), "evidence_count"))
    return off.unionByName(smj).unionByName(many)


def native_coverage(spark: SparkSession, source) -> DataFrame:
    """Share of effective-plan operator nodes that run natively (Transformer nodes)."""
    h = RunHistory.of(spark, source)
    operator = ~F.col("node_name").isin(*WRAPPERS) & ~F.col("node_name").startswith("WholeStageCodegen")
    agg = _kept(h).groupBy(*EXECUTION).agg(
        F.count_if(operator).alias("n_nodes"),
        F.count_if(operator & F.col("node_name").contains("Transformer")).alias("n_native"))
    return agg.select(*EXECUTION, "n_nodes", "n_native",
                      F.try_divide(F.col("n_native").cast("double"),
                                   F.nullif("n_nodes", F.lit(0)).cast("double")).alias("share"),
                      (F.col("n_native") > 0).alias("offloaded"))


def native_fallbacks(spark: SparkSession, source) -> DataFrame:
    """Row-based SortMergeJoin, HashAggregate or Sort nodes left in offloaded plans."""
    h = RunHistory.of(spark, source)
    kept = _kept(h)
    offloaded = kept.where(F.col("node_name").contains("Transformer")).select(*EXECUTION).distinct()
    return (kept.where(F.col("node_name").isin(*ROW_FALLBACKS)).join(offloaded, EXECUTION, "left_semi")
            .select(*_node_key(), "node_name"))


def columnar_transitions(spark: SparkSession, source) -> DataFrame:
    """Columnar/row transitions and columnar exchanges with their neighbours."""
    h = RunHistory.of(spark, source)
    plan = effective_plan(h)
    bounds = plan.where(~F.col("reused") & (F.col("node_name").isin(*TRANSITIONS)
                                            | F.col("node_name").startswith("ColumnarExchange")))
    child = plan.where(F.col("child_pos") == 0).select(
        *PLAN, F.col("parent_id").alias("node_id"), F.col("node_name").alias("child_name"))
    child = child.groupBy(*PLAN, "node_id").agg(F.min("child_name").alias("child_name"))
    parent = plan.select(*PLAN, F.col("node_id").alias("parent_id"),
                         F.col("node_name").alias("parent_name"))
    j = bounds.join(child, PLAN + ["node_id"], "left").join(parent, PLAN + ["parent_id"], "left")
    return j.groupBy(*EXECUTION, F.col("node_name").alias("boundary"), "child_name",
                     "parent_name").agg(F.count(F.lit(1)).alias("n"))



# Expected-result SQL (DuckDB) stating what the plan rules return.  The effective
# plan is the final phase when an execution has one, else the initial phase;
# ``reused`` holds every ReusedExchange node and its descendants; ``paths``
# numbers nodes in pre-order by the path of (child_pos, node_id) from the root.
_PLAN_CTE = """
WITH RECURSIVE n AS (SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id) FROM plan_nodes),
fin AS (SELECT DISTINCT app_id, attempt_id, execution_id FROM n WHERE phase = 'final'),
eff AS (
  SELECT n.* FROM n LEFT JOIN fin USING (app_id, attempt_id, execution_id)
  WHERE n.phase = 'final' OR fin.execution_id IS NULL),
reused(app_id, attempt_id, execution_id, phase, node_id) AS (
  SELECT app_id, attempt_id, execution_id, phase, node_id FROM n WHERE node_name = 'ReusedExchange'
  UNION
  SELECT c.app_id, c.attempt_id, c.execution_id, c.phase, c.node_id
  FROM n c JOIN reused r ON c.app_id = r.app_id AND c.attempt_id = r.attempt_id
   AND c.execution_id = r.execution_id AND c.phase = r.phase AND c.parent_id = r.node_id),
kept AS (
  SELECT e.* FROM eff e WHERE NOT EXISTS (
    SELECT 1 FROM reused r WHERE r.app_id = e.app_id AND r.attempt_id = e.attempt_id
      AND r.execution_id = e.execution_id AND r.phase = e.phase AND r.node_id = e.node_id)),
paths(app_id, attempt_id, execution_id, phase, node_id, path) AS (
  SELECT app_id, attempt_id, execution_id, phase, node_id, [0, node_id] FROM eff WHERE parent_id IS NULL
  UNION ALL
  SELECT c.app_id, c.attempt_id, c.execution_id, c.phase, c.node_id, list_concat(p.path, [c.child_pos, c.node_id])
  FROM eff c JOIN paths p ON c.app_id = p.app_id AND c.attempt_id = p.attempt_id
   AND c.execution_id = p.execution_id AND c.phase = p.phase AND c.parent_id = p.node_id)
"""


def _metric_sql(name: str) -> str:
    return (f"list_sum(list_transform(list_filter(metrics, lambda m: m.name = '{name}'), lambda m: m.value))")


BROADCAST_TOO_LARGE_SQL = _PLAN_CTE + f"""
SELECT app_id, attempt_id, execution_id, node_id, {_metric_sql('data size')} AS data_size
FROM kept
WHERE (starts_with(node_name, 'BroadcastExchange') OR starts_with(node_name, 'ColumnarBroadcastExchange'))
  AND {_metric_sql('data size')} > 1073741824
"""

LONG_FILTER_SQL = _PLAN_CTE + """
SELECT app_id, attempt_id, execution_id, node_id,
       CAST(length(CASE WHEN strpos(detail, ' ') > 0 THEN substr(detail, strpos(detail, ' ') + 1) ELSE '' END)
            AS INTEGER) AS condition_length
FROM kept
WHERE starts_with(node_name, 'Filter')
  AND length(CASE WHEN strpos(detail, ' ') > 0 THEN substr(detail, strpos(detail, ' ') + 1) ELSE '' END) > 1000
"""

SMALL_FILES_READ_SQL = _PLAN_CTE + f"""
SELECT * FROM (
  SELECT app_id, attempt_id, execution_id, node_id, node_name,
         {_metric_sql('number of files read')} AS files, {_metric_sql('size of files read')} AS bytes,
         {_metric_sql('size of files read')} / {_metric_sql('number of files read')} AS mean_file_bytes
  FROM kept WHERE starts_with(node_name, 'Scan '))
WHERE files > 100 AND mean_file_bytes < 3145728
"""

SMALL_FILES_WRITTEN_SQL = _PLAN_CTE + f"""
SELECT app_id, attempt_id, execution_id, node_id, files, bytes, bytes / files AS mean_file_bytes,
       files / nullif(parts, 0) AS files_per_partition,
       CAST(greatest(1, ceil(bytes / 134217728)) AS BIGINT) AS suggested_files
FROM (SELECT app_id, attempt_id, execution_id, node_id, {_metric_sql('number of written files')} AS files,
             {_metric_sql('written output')} AS bytes, {_metric_sql('number of dynamic part')} AS parts
      FROM kept)
WHERE files IS NOT NULL AND files > 100 AND bytes / files < 3145728
"""

NATIVE_COVERAGE_SQL = _PLAN_CTE + """
SELECT app_id, attempt_id, execution_id, n_nodes, n_native, n_native / nullif(n_nodes, 0) AS share,
       n_native > 0 AS offloaded
FROM (
  SELECT app_id, attempt_id, execution_id,
         count(*) FILTER (WHERE node_name NOT IN ('AdaptiveSparkPlan', 'InputAdapter', 'AQEShuffleRead')
                            AND NOT starts_with(node_name, 'WholeStageCodegen')) AS n_nodes,
         count(*) FILTER (WHERE node_name NOT IN ('AdaptiveSparkPlan', 'InputAdapter', 'AQEShuffleRead')
                            AND NOT starts_with(node_name, 'WholeStageCodegen')
                            AND contains(node_name, 'Transformer')) AS n_native
  FROM kept GROUP BY 1, 2, 3)
"""

NATIVE_FALLBACKS_SQL = _PLAN_CTE + """
SELECT k.app_id, k.attempt_id, k.execution_id, k.node_id, k.node_name
FROM kept k
WHERE k.node_name IN ('SortMergeJoin', 'HashAggregate', 'Sort')
  AND EXISTS (SELECT 1 FROM kept o WHERE o.app_id = k.app_id AND o.attempt_id = k.attempt_id
                AND o.execution_id = k.execution_id AND contains(o.node_name, 'Transformer'))
"""

COLUMNAR_TRANSITIONS_SQL = _PLAN_CTE + """
SELECT b.app_id, b.attempt_id, b.execution_id, b.node_name AS boundary,
       (SELECT min(c.node_name) FROM eff c WHERE c.app_id = b.app_id AND c.attempt_id = b.attempt_id
          AND c.execution_id = b.execution_id AND c.phase = b.phase AND c.parent_id = b.node_id
          AND c.child_pos = 0) AS child_name,
       p.node_name AS parent_name, count(*) AS n
FROM kept b
LEFT JOIN eff p ON p.app_id = b.app_id AND p.attempt_id = b.attempt_id AND p.execution_id = b.execution_id
  AND p.phase = b.phase AND p.node_id = b.parent_id
WHERE b.node_name IN ('VeloxColumnarToRow', 'RowToVeloxColumnar') OR starts_with(b.node_name, 'ColumnarExchange')
GROUP BY ALL
"""

AQE_EFFECTIVENESS_SQL = """
WITH RECURSIVE n AS (SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id) FROM plan_nodes),
reused(app_id, attempt_id, execution_id, phase, node_id) AS (
  SELECT app_id, attempt_id, execution_id, phase, node_id FROM n WHERE node_name = 'ReusedExchange'
  UNION
  SELECT c.app_id, c.attempt_id, c.execution_id, c.phase, c.node_id
  FROM n c JOIN reused r ON c.app_id = r.app_id AND c.attempt_id = r.attempt_id
   AND c.execution_id = r.execution_id AND c.phase = r.phase AND c.parent_id = r.node_id),
k AS (SELECT * FROM n WHERE NOT EXISTS (
        SELECT 1 FROM reused r WHERE r.app_id = n.app_id AND r.attempt_id = n.attempt_id
          AND r.execution_id = n.execution_id AND r.phase = n.phase AND r.node_id = n.node_id)),
c AS (
  SELECT app_id, attempt_id, execution_id,
         count(*) FILTER (WHERE phase = 'initial') AS ni, count(*) FILTER (WHERE phase = 'final') AS nf,
         count(*) FILTER (WHERE phase = 'initial' AND node_name = 'SortMergeJoin') AS initial_smj,
         count(*) FILTER (WHERE phase = 'final' AND node_name = 'SortMergeJoin') AS final_smj,
         count(*) FILTER (WHERE phase = 'final' AND node_name = 'BroadcastHashJoin') AS final_bhj,
         count(*) FILTER (WHERE phase = 'initial' AND node_name IN ('Exchange', 'BroadcastExchange'))
           AS initial_exchanges,
         count(*) FILTER (WHERE phase = 'final' AND node_name IN ('Exchange', 'BroadcastExchange'))
           AS final_exchanges,
         count(*) FILTER (WHERE phase = 'final' AND node_name = 'AQEShuffleRead') > 0 AS has_shuffle_read
  FROM k GROUP BY 1, 2, 3)
SELECT app_id, attempt_id, execution_id, initial_smj, final_smj, final_bhj, initial_exchanges,
       final_exchanges, greatest(0, initial_smj - final_smj) AS smj_to_bhj,
       final_exchanges < initial_exchanges AS fewer_exchanges, has_shuffle_read
FROM c WHERE ni > 0 AND nf > 0
"""

FULL_SCAN_SQL = _PLAN_CTE + """
, layouts AS (
  SELECT table_name, list_filter(k, lambda x, i: list_position(k, x) = i) AS keys
  FROM (SELECT table_name, list_concat(partition_cols, coalesce(cluster_cols, []), zorder_cols) AS k
        FROM table_layouts)),
scans AS (
  SELECT app_id, attempt_id, execution_id, node_id, string_split(node_name, ' ')[-1] AS table_name,
         coalesce(metadata['PartitionFilters'], '') || ' ' || coalesce(metadata['PushedFilters'], '') AS f
  FROM kept WHERE starts_with(node_name, 'Scan ') OR contains(node_name, 'ScanTransformer'))
SELECT s.app_id, s.attempt_id, s.execution_id, s.node_id, s.table_name, l.keys
FROM scans s JOIN layouts l USING (table_name)
WHERE len(l.keys) > 0
  AND NOT list_bool_or(list_transform(l.keys, lambda k: regexp_matches(s.f, '(^|[^A-Za-z0-9_])\\Q' || k || '\\E#')))
"""

_JOIN_SIDES = """
, ordered AS (SELECT e.*, p.path FROM eff e JOIN paths p USING (app_id, attempt_id, execution_id, phase, node_id)),
joins AS (
  SELECT o.* FROM ordered o WHERE o.node_name IN ({names}) AND NOT EXISTS (
    SELECT 1 FROM reused r WHERE r.app_id = o.app_id AND r.attempt_id = o.attempt_id
      AND r.execution_id = o.execution_id AND r.phase = o.phase AND r.node_id = o.node_id)),
kids AS (
  SELECT j.app_id, j.attempt_id, j.execution_id, j.phase, j.node_id AS join_id, j.node_name AS join_name,
         c.child_pos, c.path
  FROM joins j JOIN ordered c ON c.app_id = j.app_id AND c.attempt_id = j.attempt_id
   AND c.execution_id = j.execution_id AND c.phase = j.phase AND c.parent_id = j.node_id
  WHERE c.child_pos IN (0, 1)),
sides AS (
  SELECT k.app_id, k.attempt_id, k.execution_id, k.join_id, k.join_name, k.child_pos,
         arg_min({metric}, d.path) AS v
  FROM kids k JOIN ordered d ON d.app_id = k.app_id AND d.attempt_id = k.attempt_id
   AND d.execution_id = k.execution_id AND d.phase = k.phase AND d.path[1:len(k.path)] = k.path
  WHERE {metric} IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT app_id, attempt_id, execution_id, join_id, join_name,
         max(v) FILTER (WHERE child_pos = 0) AS l, max(v) FILTER (WHERE child_pos = 1) AS r
  FROM sides GROUP BY ALL)
"""

BROADCAST_CANDIDATES_SQL = _PLAN_CTE + _JOIN_SIDES.format(
    names="'SortMergeJoin'", metric=_metric_sql("data size").replace("metrics", "d.metrics")) + """
SELECT app_id, attempt_id, execution_id, join_id AS node_id, least(l, r) AS small_bytes,
       greatest(l, r) AS large_bytes
FROM pairs
WHERE l IS NOT NULL AND r IS NOT NULL AND (
  least(l, r) < 10485760
  OR (least(l, r) < 104857600 AND greatest(l, r) > 10737418240)
  OR (least(l, r) < 1073741824 AND greatest(l, r) > 322122547200)
  OR (least(l, r) < 5368709120 AND greatest(l, r) > 1099511627776))
"""

LARGE_CROSS_JOIN_SQL = _PLAN_CTE + _JOIN_SIDES.format(
    names="'BroadcastNestedLoopJoin', 'CartesianProduct'",
    metric=_metric_sql("number of output rows").replace("metrics", "d.metrics")) + """
SELECT app_id, attempt_id, execution_id, join_id AS node_id, join_name AS node_name, l AS left_rows,
       r AS right_rows, CAST(CAST(l AS HUGEINT) * r AS DECIMAL(38, 0)) AS product
FROM pairs
WHERE l IS NOT NULL AND r IS NOT NULL AND CAST(l AS HUGEINT) * r > 10000000000
"""


def _aqe_opportunities_sql() -> str:
    from runlens.operators.compare import _with
    from runlens.operators.diagnostics import SHUFFLE_PARTITION_SIZING_SQL
    candidates = "WITH cand AS (" + BROADCAST_CANDIDATES_SQL.strip() + ")"
    sizing = "WITH sizing AS (" + SHUFFLE_PARTITION_SIZING_SQL.strip() + ")"
    return _with(candidates, sizing) + """
, conf AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id,
         max(CASE WHEN scope = 'spark' AND key = 'spark.sql.adaptive.enabled' THEN lower(trim(value)) END) AS aqe,
         max(CASE WHEN scope = 'spark' AND key = 'spark.sql.adaptive.coalescePartitions.enabled'
                  THEN lower(trim(value)) END) AS coal
  FROM env_properties GROUP BY 1, 2)
SELECT app_id, attempt_id, 'aqe_off' AS reason, CAST(1 AS BIGINT) AS evidence_count FROM conf WHERE aqe = 'false'
UNION ALL
SELECT app_id, attempt_id, 'small_side_smj', count(*) FROM cand GROUP BY 1, 2
UNION ALL
SELECT s.app_id, s.attempt_id, 'uncoalesced_small_partitions', count(*)
FROM sizing s LEFT JOIN conf USING (app_id, attempt_id)
WHERE s.sizing = 'too_many' AND coalesce(conf.coal, '') <> 'true' GROUP BY 1, 2
"""


AQE_OPPORTUNITIES_SQL = _aqe_opportunities_sql()
