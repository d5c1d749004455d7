"""The whole diagnose job over a fleet: logs and snapshots to ranked findings.

Attempts captured by the run-history service come from the snapshot tables;
attempts known only from their event logs are rebuilt from the logs (events
→ entity tables) and conformed to the snapshot shapes.  Every rule then runs
once over the union, and one ranked findings table results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.functions.keys import ATTEMPT
from runlens.history import RunHistory
from runlens.operators import entities as E
from runlens.operators.findings import ranked_findings
from runlens.plans import graph as G
from runlens.sources.snapshots import SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select ``df`` in the fixed schema of captured table ``name`` (missing columns null)."""
    schema = StructType.fromDDL(SCHEMAS[name])
    cols = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def log_tables(spark: SparkSession, h: RunHistory) -> dict[str, DataFrame]:
    """Entity tables rebuilt from the event logs, in snapshot shapes."""
    tasks = E.tasks_table(spark, h)
    stages = E.stages_table(spark, h)
    executors = E.executors_table(spark, h).withColumn("host_port", F.col("host"))
    props = E.build_properties(spark, h)
    graph = G.plan_graph_table(spark, h)
    values = G.build_node_metrics(spark, h)
    node_metrics = values.groupBy(*ATTEMPT, "execution_id", "node_id").agg(
        F.collect_list(F.struct(F.col("metric").alias("name"), F.col("value"))).alias("metrics"))
    finals = graph.where(F.col("phase") == "final").select(*ATTEMPT, "execution_id").distinct()
    chosen = graph.where(F.col("phase") == "final").withColumn("_has", F.lit(True)).unionByName(
        graph.where(F.col("phase") == "initial").join(finals, ATTEMPT + ["execution_id"], "left_anti")
        .withColumn("_has", F.lit(True)))
    nodes = graph.drop("metrics").join(
        chosen.select(*ATTEMPT, "execution_id", "phase", "node_id", "_has"),
        ATTEMPT + ["execution_id", "phase", "node_id"], "left").join(
        node_metrics, ATTEMPT + ["execution_id", "node_id"], "left").withColumn(
        "metrics", F.when(F.col("_has"), F.coalesce("metrics", F.array().cast(
            "array<struct<name:string,value:bigint>>"))).otherwise(
            F.array().cast("array<struct<name:string,value:bigint>>")))
    return {
        "app_attempts": conform(E.build_attempts(spark, h), "app_attempts"),
        "task_attempts": conform(tasks, "task_attempts"),
        "run_stages": conform(stages, "run_stages"),
        "run_executors": conform(executors, "run_executors"),
        "env_properties": conform(props, "env_properties"),
        "plan_nodes": conform(nodes, "plan_nodes"),
        "run_jobs": conform(E.jobs_table(spark, h), "run_jobs"),
        "sql_runs": conform(E.build_sql_executions(spark, h), "sql_runs"),
    }


def fleet_history(spark: SparkSession, h: RunHistory) -> RunHistory:
    """Snapshot tables plus log-derived rows of attempts the snapshots lack."""
    tables = {}
    for name, from_logs in log_tables(spark, h).items():
        captured = h.raw(name)
        keys = captured.select(F.col("app_id"), F.coalesce("attempt_id", F.lit("")).alias("attempt_id"))
        only_logs = from_logs.join(keys.distinct(), ATTEMPT, "left_anti")
        tables[name] = captured.unionByName(only_logs)
    for name in ("table_commits", "table_layouts"):
        tables[name] = h.raw(name)
    return RunHistory(spark, h.root, tables)


def fleet_diagnosis(spark: SparkSession, source) -> DataFrame:
    """Events to entity tables to every rule to one ranked findings table."""
    h = RunHistory.of(spark, source)
    return ranked_findings(spark, h.related("fleet", lambda: fleet_history(spark, h)))
