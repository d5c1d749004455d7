"""Exchanges that an attempt computes more than once from the same inputs.

Every plan node gets a fingerprint of its whole subtree, built from the leaves up:
the hash of its own text and of its children's fingerprints.  Equal subtrees then
meet in an ordinary aggregation, wherever they occur.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from runlens.functions.keys import ATTEMPT, EXECUTION, PLAN
from runlens.history import RunHistory
from runlens.plans.rules import _PLAN_CTE, _metric_sql
from runlens.plans.tree import effective_plan, metric

# Ids that differ between two runs of the same plan: expression ids and plan ids.
RUN_IDS = "(#|plan_id=)[0-9]+"


def node_text(name: Column, detail: Column, metadata: Column) -> Column:
    """What a node says, the same in every execution; null metadata equals empty metadata."""
    entries = F.array_sort(F.map_entries(F.coalesce(metadata, F.create_map().cast("map<string,string>"))))
    return F.regexp_replace(F.to_json(F.struct(name.alias("name"), detail.alias("detail"), entries.alias("metadata"))), RUN_IDS, "")


def fingerprints(depths: Iterable[int], texts: Iterable[str]) -> list[str]:
    """The fingerprint of each node's subtree, for the nodes of one plan in pre-order."""
    found: list[str] = []
    open_: dict[int, list[str]] = {}  # by depth, subtrees whose parent is still to come, from right to left
    for depth, text in zip(reversed(list(depths)), reversed(list(texts))):
        children = reversed(open_.pop(depth + 1, []))
        found.append(blake2b(f"{text}({','.join(children)})".encode(), digest_size=16).hexdigest())
        open_.setdefault(depth, []).append(found[-1])
    return found[::-1]


@F.pandas_udf(ArrayType(StringType()))
def _plan_fingerprints(depths: pd.Series, texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprints(d, t) for d, t in zip(depths, texts)])


def repeated_exchanges(spark: SparkSession, source) -> DataFrame:
    """Groups of equal exchanges of one attempt, with the bytes moved again: candidates for caching.

    Exchanges that Spark itself reuses don't count, nor does anything below them.
    """
    h = RunHistory.of(spark, source)
    nodes = effective_plan(h).select(*PLAN, F.struct(
        "pre", "depth", "node_id", "node_name", F.sha2(node_text(F.col("node_name"), F.col("detail"), F.col("metadata")), 256).alias("text"),
        (F.contains("node_name", F.lit("Exchange")) & ~F.col("reused")).alias("counts"),
        F.coalesce(metric("data size"), F.lit(0)).alias("bytes")).alias("node"))
    plans = nodes.groupBy(*PLAN).agg(F.array_sort(F.collect_list("node")).alias("nodes"))  # a plan has a few thousand nodes at most
    marked = plans.withColumn("prints", _plan_fingerprints("nodes.depth", "nodes.text"))
    exchanges = marked.select(*EXECUTION, F.explode(F.arrays_zip("nodes", "prints")).alias("n")).where("n.nodes.counts").select(
        *EXECUTION, F.col("n.prints").alias("print"), "n.nodes.node_id", "n.nodes.node_name", "n.nodes.bytes")

    def gather(rows: DataFrame, keys: list[str], n: Column, first: Column) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min(first).alias("first"), n.alias("n"), F.count(F.lit(1)).alias("n_executions"), F.sum("bytes").alias("bytes"))
    # first per execution, so that executions are counted without keeping their ids
    by_execution = gather(exchanges, [*EXECUTION, "print"], F.count(F.lit(1)), F.struct("execution_id", "node_id", "node_name", "bytes"))
    groups = gather(by_execution, [*ATTEMPT, "print"], F.sum("n"), F.col("first")).where("n > 1")
    return groups.select(*ATTEMPT, "first.execution_id", "first.node_id", "first.node_name", "n", "n_executions",
                         (F.col("bytes") - F.col("first.bytes")).alias("repeated_bytes"))


# Expected-result SQL (DuckDB): lists every exchange's subtree node by node and compares the lists.
REPEATED_EXCHANGES_SQL = _PLAN_CTE + f"""
, tok AS (
  SELECT p.app_id, p.attempt_id, p.execution_id, p.phase, p.node_id, p.path,
         regexp_replace(concat_ws(chr(1), e.node_name, e.detail, coalesce(CAST(list_sort(map_entries(e.metadata)) AS VARCHAR), '[]')),
                        '(#|plan_id=)[0-9]+', '', 'g') AS text
  FROM paths p JOIN eff e USING (app_id, attempt_id, execution_id, phase, node_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY app_id, attempt_id, execution_id, phase ORDER BY path) AS pre FROM tok),
x AS (
  SELECT app_id, attempt_id, execution_id, phase, node_id, node_name, coalesce({_metric_sql('data size')}, 0) AS bytes
  FROM kept WHERE contains(node_name, 'Exchange')),
sub AS (
  SELECT x.app_id, x.attempt_id, x.execution_id, x.node_id, x.node_name, x.bytes,
         list([CAST(len(d.path) - len(o.path) AS VARCHAR), d.text] ORDER BY d.pre) AS tree
  FROM x JOIN ranked o USING (app_id, attempt_id, execution_id, phase, node_id)
  JOIN ranked d ON d.app_id = x.app_id AND d.attempt_id = x.attempt_id AND d.execution_id = x.execution_id
   AND d.phase = x.phase AND d.path[1:len(o.path)] = o.path
  GROUP BY ALL)
SELECT app_id, attempt_id, min({{'e': execution_id, 'n': node_id}}).e AS execution_id, min({{'e': execution_id, 'n': node_id}}).n AS node_id,
       arg_min(node_name, {{'e': execution_id, 'n': node_id}}) AS node_name, count(*) AS n, count(DISTINCT execution_id) AS n_executions,
       CAST(sum(bytes) - arg_min(bytes, {{'e': execution_id, 'n': node_id}}) AS BIGINT) AS repeated_bytes
FROM sub GROUP BY app_id, attempt_id, tree HAVING count(*) > 1
"""
