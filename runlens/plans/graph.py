"""Plan graphs and node metrics from SQL events in the event logs.

``sparkPlanInfo`` is a recursive JSON tree, which a Spark schema cannot
describe.  The last initial and final tree of each execution is selected with
DataFrame operations, and only that one document per plan is walked in
Python (``mapInPandas``), numbering nodes in pre-order.  Metric values are
then summed from accumulator updates with ordinary aggregations and joined to
the metrics that the walk lists for each node.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT, EXECUTION, PLAN
from runlens.history import RunHistory
from runlens.operators.entities import SQL_PREFIX, event_order
from runlens.sources.eventlogs import events

_START = "SparkListenerSQLExecutionStart"
_UPDATE = "SparkListenerSQLAdaptiveExecutionUpdate"
_ACCUMS = "SparkListenerDriverAccumUpdates"

NODE_SCHEMA = (
    "app_id string, attempt_id string, execution_id bigint, phase string, node_id int, "
    "parent_id int, child_pos int, last_descendant_id int, node_name string, detail string, "
    "reused boolean, metadata map<string,string>, "
    "metrics array<struct<name: string, accumulator_id: bigint, metric_type: string>>")
NODE_COLUMNS = ["app_id", "attempt_id", "execution_id", "phase", "node_id", "parent_id",
                "child_pos", "last_descendant_id", "node_name", "detail", "reused"]


NODE_SCHEMA_COLUMNS = ["app_id", "attempt_id", "execution_id", "phase", "node_id", "parent_id",
                       "child_pos", "last_descendant_id", "node_name", "detail", "reused",
                       "metadata", "metrics"]


def walk_plan(doc: str) -> list[dict]:
    """Flatten one ``sparkPlanInfo`` document into node dicts in pre-order."""
    root = json.loads(doc) if doc else None
    if not isinstance(root, dict):
        return []
    out: list[dict] = []
    stack = [(root, None, 0, False, False)]
    open_nodes: list[dict] = []
    while stack:
        node, parent, pos, inherited, closing = stack.pop()
        if closing:
            open_nodes.pop()["last_descendant_id"] = len(out) - 1
            continue
        name = node.get("nodeName")
        row = {
            "node_id": len(out), "parent_id": parent, "child_pos": pos,
            "node_name": name, "detail": node.get("simpleString"),
            "reused": inherited or name == "ReusedExchange",
            "metadata": {str(k): None if v is None else str(v)
                         for k, v in (node.get("metadata") or {}).items()},
            "metrics": [{"name": m.get("name"), "accumulator_id": m.get("accumulatorId"),
                         "metric_type": m.get("metricType")}
                        for m in (node.get("metrics") or []) if isinstance(m, dict)],
        }
        out.append(row)
        open_nodes.append(row)
        stack.append((node, None, 0, False, True))
        children = [c for c in (node.get("children") or []) if isinstance(c, dict)]
        for i in range(len(children) - 1, -1, -1):
            stack.append((children[i], row["node_id"], i, row["reused"], False))
    return out


def _walk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = NODE_SCHEMA_COLUMNS
    for pdf in batches:
        rows = []
        for rec in pdf.itertuples(index=False):
            for node in walk_plan(rec.plan):
                node.update(app_id=rec.app_id, attempt_id=rec.attempt_id,
                            execution_id=rec.execution_id, phase=rec.phase)
                rows.append(node)
        yield pd.DataFrame(rows, columns=cols)


def plan_documents(h: RunHistory) -> DataFrame:
    """The last initial and final ``sparkPlanInfo`` of each execution, as JSON text."""
    ev = events(h).where(F.col("event").isin(SQL_PREFIX + _START, _START, SQL_PREFIX + _UPDATE, _UPDATE))
    p = F.from_json("json", "executionId BIGINT, sparkPlanInfo STRING")
    docs = ev.select(*ATTEMPT, "file_index", "line_no", "log_path", p.alias("p"),
                     F.when(F.col("event").endswith(_START), F.lit("initial"))
                     .otherwise(F.lit("final")).alias("phase"))
    return docs.groupBy(*ATTEMPT, F.col("p.executionId").alias("execution_id"), "phase").agg(
        F.max_by("p.sparkPlanInfo", event_order()).alias("plan")).where(F.col("plan").isNotNull())


def plan_graph_table(spark: SparkSession, h: RunHistory) -> DataFrame:
    """All nodes of all plans with their metric definitions, stored once."""
    return h.stored("plan_graph_from_logs",
                    lambda: plan_documents(h).mapInPandas(_walk_batches, NODE_SCHEMA))


def build_plan_graph(spark: SparkSession, source) -> DataFrame:
    """Nodes of each execution's initial and final plan, numbered in pre-order."""
    h = RunHistory.of(spark, source)
    plan_edges(spark, h)
    return plan_graph_table(spark, h).select(*NODE_COLUMNS)


def plan_edges(spark: SparkSession, source) -> DataFrame:
    """Edges child → parent of every plan, stored beside the nodes."""
    h = RunHistory.of(spark, source)
    return h.stored("plan_edges_from_logs", lambda: plan_graph_table(spark, h).where(
        F.col("parent_id").isNotNull()).select(
        *PLAN, F.col("node_id").alias("from_id"), F.col("parent_id").alias("to_id"), "child_pos"))


def accumulator_updates(h: RunHistory) -> DataFrame:
    """Per attempt and accumulator id, the sum of its SQL metric updates.

    Updates come from driver accumulator events and from task accumulables
    marked ``sql``; a line repeated verbatim in a log counts once.
    """
    ev = events(h)
    driver = (ev.where(F.col("event").isin(SQL_PREFIX + _ACCUMS, _ACCUMS))
              .select(*ATTEMPT, "json").dropDuplicates()
              .select(*ATTEMPT, F.explode(F.from_json("json", "accumUpdates ARRAY<ARRAY<BIGINT>>")
                                          ["accumUpdates"]).alias("u"))
              .select(*ATTEMPT, F.col("u")[0].alias("accumulator_id"), F.col("u")[1].alias("v")))
    acc = "`Task Info` STRUCT<Accumulables: ARRAY<STRUCT<ID: BIGINT, Update: STRING, Metadata: STRING>>>"
    tasks = (ev.where((F.col("event") == "SparkListenerTaskEnd") & F.col("json").contains('"sql"'))
             .select(*ATTEMPT, "json").dropDuplicates()
             .select(*ATTEMPT, F.explode(F.from_json("json", acc)["Task Info"]["Accumulables"]).alias("a"))
             .where(F.col("a.Metadata") == "sql")
             .select(*ATTEMPT, F.col("a.ID").alias("accumulator_id"),
                     F.col("a.Update").try_cast("bigint").alias("v")))
    return driver.unionByName(tasks).groupBy(*ATTEMPT, "accumulator_id").agg(
        F.sum("v").alias("value"))


def build_node_metrics(spark: SparkSession, source) -> DataFrame:
    """Value of every plan-node metric, summed from accumulator updates."""
    h = RunHistory.of(spark, source)
    return h.stored("node_metrics_from_logs", lambda: _node_metrics(spark, h))


def _node_metrics(spark: SparkSession, h: RunHistory) -> DataFrame:
    g = plan_graph_table(spark, h)
    finals = g.where(F.col("phase") == "final").select(*EXECUTION).distinct()
    chosen = g.where(F.col("phase") == "final").unionByName(
        g.where(F.col("phase") == "initial").join(finals, EXECUTION, "left_anti"))
    m = chosen.select(*EXECUTION, "node_id", F.explode("metrics").alias("m")).select(
        *EXECUTION, "node_id", F.col("m.name").alias("metric"),
        F.col("m.metric_type").alias("metric_type"), F.col("m.accumulator_id").alias("accumulator_id"))
    j = m.join(accumulator_updates(h), ATTEMPT + ["accumulator_id"], "left")
    return j.select(*EXECUTION, "node_id", "metric", "metric_type",
                    F.coalesce("value", F.lit(0)).cast("long").alias("value"))



# Expected-result SQL (DuckDB): the last plan document per execution and phase is
# walked recursively; nodes are numbered in pre-order by their child-index path.
_TREE_BODY = """
, docs AS (
  SELECT app_id, attempt_id, CAST(json_extract(json, '$.executionId') AS BIGINT) AS execution_id,
         CASE WHEN ends_with(event, 'SparkListenerSQLExecutionStart') THEN 'initial' ELSE 'final' END AS phase,
         arg_max_null(json_extract(json, '$.sparkPlanInfo'), o) AS plan
  FROM e WHERE event IN ('org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart',
                         'SparkListenerSQLExecutionStart',
                         'org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate',
                         'SparkListenerSQLAdaptiveExecutionUpdate')
  GROUP BY ALL),
tree(app_id, attempt_id, execution_id, phase, path, node, reused, ppath, child_pos) AS (
  SELECT app_id, attempt_id, execution_id, phase, [0], plan,
         coalesce(json_extract_string(plan, '$.nodeName') = 'ReusedExchange', false), NULL::INTEGER[], 0
  FROM docs WHERE plan IS NOT NULL AND json_type(plan) = 'OBJECT'
  UNION ALL
  SELECT t.app_id, t.attempt_id, t.execution_id, t.phase, list_append(t.path, CAST(r.i AS INTEGER)),
         json_extract(t.node, '$.children[' || r.i || ']'),
         t.reused OR coalesce(json_extract_string(json_extract(t.node, '$.children[' || r.i || ']'), '$.nodeName')
                              = 'ReusedExchange', false),
         t.path, CAST(r.i AS INTEGER)
  FROM tree t, unnest(range(CAST(coalesce(json_array_length(t.node, '$.children'), 0) AS BIGINT))) AS r(i)),
num AS (SELECT *, CAST(row_number() OVER (PARTITION BY app_id, attempt_id, execution_id, phase ORDER BY path) - 1
                       AS INTEGER) AS node_id FROM tree)
"""


def _graph_sql(body: str) -> str:
    from runlens.operators.entities import _events_sql
    return _events_sql(_TREE_BODY + body).replace("WITH f0 AS", "WITH RECURSIVE f0 AS", 1)


BUILD_PLAN_GRAPH_SQL = _graph_sql("""
SELECT n.app_id, n.attempt_id, n.execution_id, n.phase, n.node_id, p.node_id AS parent_id, n.child_pos,
       CAST((SELECT max(d.node_id) FROM num d WHERE d.app_id = n.app_id AND d.attempt_id = n.attempt_id
               AND d.execution_id = n.execution_id AND d.phase = n.phase AND d.path[1:len(n.path)] = n.path)
            AS INTEGER) AS last_descendant_id,
       json_extract_string(n.node, '$.nodeName') AS node_name, json_extract_string(n.node, '$.simpleString') AS detail,
       n.reused
FROM num n LEFT JOIN num p ON p.app_id = n.app_id AND p.attempt_id = n.attempt_id
  AND p.execution_id = n.execution_id AND p.phase = n.phase AND p.path = n.ppath
""")

BUILD_NODE_METRICS_SQL = _graph_sql("""
, fin AS (SELECT DISTINCT app_id, attempt_id, execution_id FROM num WHERE phase = 'final'),
chosen AS (SELECT n.* FROM num n LEFT JOIN fin USING (app_id, attempt_id, execution_id)
           WHERE n.phase = 'final' OR fin.execution_id IS NULL),
m AS (SELECT app_id, attempt_id, execution_id, node_id,
             unnest(json_transform(json_extract(node, '$.metrics'),
                    '[{"name": "VARCHAR", "accumulatorId": "BIGINT", "metricType": "VARCHAR"}]')) AS x
      FROM chosen),
dl AS (SELECT DISTINCT app_id, attempt_id, json FROM e
       WHERE event IN ('org.apache.spark.sql.execution.ui.SparkListenerDriverAccumUpdates',
                       'SparkListenerDriverAccumUpdates')),
du AS (SELECT app_id, attempt_id, unnest(CAST(json_extract(json, '$.accumUpdates') AS BIGINT[][])) AS u FROM dl),
tl AS (SELECT DISTINCT app_id, attempt_id, json FROM e WHERE event = 'SparkListenerTaskEnd' AND contains(json, '"sql"')),
tu AS (SELECT app_id, attempt_id,
              unnest(json_transform(json_extract(json, '$."Task Info".Accumulables'),
                     '[{"ID": "BIGINT", "Update": "VARCHAR", "Metadata": "VARCHAR"}]')) AS a FROM tl),
up AS (SELECT app_id, attempt_id, u[1] AS acc, u[2] AS v FROM du
       UNION ALL
       SELECT app_id, attempt_id, a.ID, TRY_CAST(a.Update AS BIGINT) FROM tu WHERE a.Metadata = 'sql'),
tot AS (SELECT app_id, attempt_id, acc, sum(v) AS value FROM up GROUP BY ALL)
SELECT m.app_id, m.attempt_id, m.execution_id, m.node_id, m.x.name AS metric, m.x.metricType AS metric_type,
       CAST(coalesce(tot.value, 0) AS BIGINT) AS value
FROM m LEFT JOIN tot ON tot.app_id = m.app_id AND tot.attempt_id = m.attempt_id AND tot.acc = m.x.accumulatorId
""")
