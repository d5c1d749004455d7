"""Tuning jobs that bring several rules together: why a query is slow, which settings to change, which tables need upkeep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import config as C
from runlens.functions.keys import ATTEMPT, EXECUTION, STAGE
from runlens.functions.sizes import MIB
from runlens.history import RunHistory
from runlens.operators import diagnostics as D
from runlens.operators.links import job_stages, sql_jobs
from runlens.plans import rules

KRYO = "org.apache.spark.serializer.KryoSerializer"
PARTITIONS = "spark.sql.shuffle.partitions"
#: How to compact a table's small files, by its format; other formats are written anew with fewer partitions.
COMPACTION = {"delta": "OPTIMIZE", "iceberg": "rewrite_data_files"}


def execution_stages(spark: SparkSession, h: RunHistory) -> DataFrame:
    """The distinct stage attempts that each SQL execution's jobs list, stored once."""
    return h.stored("execution_stages", lambda: sql_jobs(spark, h).select(*EXECUTION, "job_id").join(
        job_stages(spark, h).select("job_id", *STAGE), [*ATTEMPT, "job_id"]).select(*EXECUTION, "stage_id", "stage_attempt").distinct())


def _flagged_stages(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Stage attempts with their totals and the causes that hold for each of them."""
    shuffle = D.shuffle_overhead(spark, h).where("flagged").select(*STAGE, F.lit("shuffle").alias("cause"))
    skew = D.task_skew(spark, h).where("severity != 'ok'").select(*STAGE, F.lit("skew"))
    slow = D.stragglers(spark, h).select(*STAGE, F.lit("stragglers"))
    causes = shuffle.union(skew).union(slow).groupBy(*STAGE).agg(F.collect_set("cause").alias("causes"))
    totals = h.table("run_stages").select(
        *STAGE, "executor_run_ms", "jvm_gc_ms", (F.col("shuffle_read_bytes") + F.col("shuffle_write_bytes")).alias("shuffle_bytes"),
        "memory_spill_bytes", "disk_spill_bytes")
    return totals.join(causes, STAGE, "left")


def query_bottlenecks(spark: SparkSession, source) -> DataFrame:
    """Per SQL execution: what its stages spent, its slowest stage, and the causes that apply."""
    h = RunHistory.of(spark, source)
    run = F.col("executor_run_ms")
    stages = execution_stages(spark, h).join(_flagged_stages(spark, h), STAGE).groupBy(*EXECUTION).agg(
        F.count(F.lit(1)).alias("n_stages"), F.sum(run).alias("run_ms"), F.sum("jvm_gc_ms").alias("gc_ms"), F.sum("shuffle_bytes").alias("shuffle_bytes"),
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"), F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
        F.min(F.struct((-run).alias("neg"), "stage_id", "stage_attempt")).alias("slowest"),
        F.flatten(F.collect_set("causes")).alias("causes"))
    gc_share = D.ratio(F.col("gc_ms"), F.col("run_ms"))
    spilled = (F.col("memory_spill_bytes") > 0) | (F.col("disk_spill_bytes") > 0)
    causes = F.concat(F.coalesce("causes", F.array().cast("array<string>")),
                      F.array_compact(F.array(F.when(gc_share > C.GC_CONCERN, F.lit("gc")), F.when(spilled, F.lit("spill")))))
    runs = h.table("sql_runs").select(*EXECUTION, "status", "duration_ms")
    return runs.join(stages, EXECUTION, "left").select(
        *EXECUTION, "status", "duration_ms", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_stages", "run_ms")],
        gc_share.alias("gc_share"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shuffle_bytes", "memory_spill_bytes", "disk_spill_bytes")],
        F.col("slowest.stage_id").alias("slowest_stage_id"), F.col("slowest.stage_attempt").alias("slowest_stage_attempt"),
        D.ratio(-F.col("slowest.neg"), F.col("run_ms")).alias("slowest_share"), F.array_sort(F.array_distinct(causes)).alias("causes"))


def _advice(rows: DataFrame, reason: str, key: str, value: Column) -> DataFrame:
    """One recommendation per attempt with a row; of several values the largest."""
    return rows.groupBy(*ATTEMPT).agg(F.max(value).cast("string").alias("recommended_value")).select(
        *ATTEMPT, F.lit(key).alias("key"), "recommended_value", F.lit(reason).alias("reason"))


def recommended_settings(spark: SparkSession, source) -> DataFrame:
    """Per attempt, the Spark settings to change, with current and recommended value and the rule behind each."""
    h = RunHistory.of(spark, source)
    on, aqe = F.lit("true"), rules.aqe_opportunities(spark, h)
    sizes = D.executor_memory(spark, h).where("verdict != 'ok'")
    advice = reduce(DataFrame.union, [
        _advice(D.serializer_check(spark, h).where("flagged"), "serializer_check", "spark.serializer", F.lit(KRYO)),
        _advice(sizes, "executor_memory", "spark.executor.memory", F.ceil(F.col("suggested_bytes") / MIB)).withColumn(
            "recommended_value", F.concat("recommended_value", F.lit("m"))),
        _advice(aqe.where("reason = 'aqe_off'"), "aqe_opportunities", "spark.sql.adaptive.enabled", on),
        _advice(aqe.where("reason = 'uncoalesced_small_partitions'"), "aqe_opportunities", "spark.sql.adaptive.coalescePartitions.enabled", on),
        _advice(D.task_skew(spark, h).where("severity != 'ok'"), "task_skew", "spark.sql.adaptive.skewJoin.enabled", on),
        _advice(D.stragglers(spark, h), "stragglers", "spark.speculation", on),
        _advice(D.shuffle_partition_sizing(spark, h).where("sizing = 'too_few'"), "shuffle_partition_sizing", PARTITIONS, F.col("suggested")),
    ])
    current = h.table("env_properties").where("scope = 'spark'").groupBy(*ATTEMPT, "key").agg(F.max(F.trim("value")).alias("current_value"))
    now, then = F.col("current_value"), F.col("recommended_value")
    enough = (F.col("key") == PARTITIONS) & (F.coalesce(now.try_cast("long"), F.lit(int(C.DEFAULT_SHUFFLE_PARTITIONS))) >= then.try_cast("long"))
    same = F.coalesce(F.lower(now) == F.lower(then), F.lit(False))
    return advice.join(current, [*ATTEMPT, "key"], "left").where(~same & ~F.coalesce(enough, F.lit(False))).select(
        *ATTEMPT, "key", "current_value", "recommended_value", "reason")


def table_maintenance(spark: SparkSession, source) -> DataFrame:
    """Per table, over all applications: scans that read it whole, small files, costly rewrites, and the upkeep it needs."""
    h = RunHistory.of(spark, source)
    node = [*EXECUTION, "node_id"]
    none = F.array().cast("array<string>")
    tables = rules.table_layouts(h)
    sorted_by = tables.select("table_name", F.coalesce("zorder_cols", none).alias("zorder_cols"))
    scans = rules.table_scans(h).join(sorted_by, "table_name")
    small_reads = rules.small_files_read(spark, h).select(rules.scanned_table().alias("table_name"))
    commits = h.table("table_commits").select(*node, "table_name").distinct()
    counts = reduce(DataFrame.union, [found.select("table_name", F.lit(kind).alias("kind")) for kind, found in {
        "n_scans": scans, "n_full_scans": rules.full_scan(spark, h), "n_small_reads": small_reads,
        "n_small_writes": rules.small_files_written(spark, h).join(commits, node), "n_inefficient_replaces": D.inefficient_replace(spark, h),
        "n_bulk_replaces": D.bulk_replace(spark, h), "n_zorder_scans": scans.where(rules.filters_on(F.col("zorder_cols")))}.items()])
    kinds = ["n_scans", "n_full_scans", "n_small_reads", "n_small_writes", "n_inefficient_replaces", "n_bulk_replaces", "n_zorder_scans"]
    found = counts.groupBy("table_name").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    n = {k: F.coalesce(k, F.lit(0)).cast("long") for k in kinds}
    how = reduce(lambda when, f: when.when(F.lower(F.trim("format")) == f, F.lit(COMPACTION[f])), COMPACTION, F.when(F.lit(False), F.lit("")))
    unused = (F.size(F.coalesce("zorder_cols", none)) > 0) & (n["n_scans"] > 0) & (n["n_zorder_scans"] == 0)
    return tables.join(found, "table_name", "left").select(
        "table_name", "format", *[n[k].alias(k) for k in kinds[:-1]],
        F.when(n["n_small_reads"] + n["n_small_writes"] > 0, how.otherwise(F.lit("repartition"))).alias("compaction"),
        n["n_zorder_scans"].alias("n_zorder_scans"), unused.alias("unused_zorder"))
