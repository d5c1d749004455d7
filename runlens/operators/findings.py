"""Findings: every rule projected onto one ranked table, and a health scorecard.

Each rule's rows become ``(attempt, rule, entity_type, entity_id, severity,
value, threshold, evidence, recommendation)``; the union is ranked per
attempt by severity.  The scorecard grades sixteen attempt-level measures
against OK / warning / critical bands (on a boundary two bands share, the
better grade wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens import config as C
from runlens.functions.keys import ATTEMPT, EXECUTION, STAGE
from runlens.functions.sizes import GIB, MIB
from runlens.history import RunHistory
from runlens.operators import diagnostics as D
from runlens.plans import rules as P
from runlens.plans.tree import effective_plan, metric

SEVERITY_ORDER = {"high": 0, "medium": 1, "low": 2}

# Per rule: the entity it reports on and the advice it gives.
RULES = {
    "task_skew": ("stage", "Split skewed keys (salting) or enable adaptive skew-join handling."),
    "executor_gc_pressure": ("executor", "Give executors more memory or reduce cached data; "
                                         "consider G1 tuning."),
    "stage_gc_pressure": ("stage", "Reduce per-task memory churn in this stage or raise executor memory."),
    "shuffle_overhead": ("stage", "Filter and project before the shuffle; broadcast small join sides."),
    "shuffle_fetch_wait": ("stage", "Shuffle fetches are slow; check network, external shuffle service "
                                    "and partition sizes."),
    "spill": ("stage", "Raise executor memory or the number of shuffle partitions."),
    "stragglers": ("stage", "Check the stragglers' hosts and input sizes; enable speculation."),
    "shuffle_partition_sizing": ("stage", "Set shuffle partitions near the suggested count or let "
                                          "adaptive execution coalesce them."),
    "executor_sizing": ("attempt", "Keep executor memory between 4 and 16 GiB per core."),
    "serializer_check": ("attempt", "Use org.apache.spark.serializer.KryoSerializer."),
    "dynamic_allocation_check": ("attempt", "Idle executors held resources; enable dynamic allocation "
                                            "or request fewer executors."),
    "large_partition": ("stage", "Repartition so no single task moves more than a few GiB."),
    "wasted_cores": ("attempt", "Most executor core time was idle; request fewer or smaller executors."),
    "executor_memory": ("attempt", "Resize executor memory to the suggested size."),
    "driver_memory": ("attempt", "Raise driver memory or stop collecting large results to the driver."),
    "inefficient_replace": ("commit", "Use merge-on-read (delete files) for small updates to large tables."),
    "bulk_replace": ("commit", "Most of the table's files were rewritten; check the write's predicate."),
    "broadcast_candidates": ("node", "Raise spark.sql.autoBroadcastJoinThreshold above the small side "
                                     "or add a broadcast hint."),
    "broadcast_too_large": ("node", "Do not broadcast relations over 1 GiB; let the join shuffle."),
    "large_cross_join": ("node", "Add an equi-join condition or pre-aggregate before the cross join."),
    "long_filter": ("node", "Replace very long IN lists or OR chains with a join against a table."),
    "full_scan": ("node", "Filter on the table's partition, cluster or z-order columns."),
    "small_files_read": ("node", "Compact the table's small files."),
    "small_files_written": ("node", "Repartition before writing, or enable adaptive write coalescing."),
    "native_fallbacks": ("node", "This operator fell back to row-based execution in a native plan."),
    "aqe_opportunities": ("attempt", "Enable adaptive query execution and partition coalescing."),
    "straggler_causes": ("host", "Data skew: split hot keys. Slow host: exclude it or enable speculation. "
                                 "GC: raise executor memory."),
    "aqe_effectiveness": ("execution", "Adaptive execution left this plan's sort-merge joins as they were; raise "
                                       "the broadcast threshold if one side is small."),
    "native_coverage": ("execution", "Most operators ran row by row; replace the unsupported ones that split the "
                                     "native part of the plan."),
    "columnar_transitions": ("execution", "Keep native operators next to each other to save conversions between "
                                          "columns and rows."),
}


def _finding(df: DataFrame, rule: str, entity: Column, severity: Column, value: Column,
             threshold: float | None, evidence: Column) -> DataFrame:
    entity_type, advice = RULES[rule]
    return df.select(
        *ATTEMPT, F.lit(rule).alias("rule"), F.lit(entity_type).alias("entity_type"),
        entity.cast("string").alias("entity_id"), severity.alias("severity"),
        value.cast("double").alias("value"), F.lit(threshold).cast("double").alias("threshold"),
        evidence.alias("evidence"), F.lit(advice).alias("recommendation"))


def _stage_id() -> Column:
    return F.concat_ws(".", F.col("stage_id").cast("string"), F.col("stage_attempt").cast("string"))


def _node_id() -> Column:
    return F.concat_ws(":", F.col("execution_id").cast("string"), F.col("node_id").cast("string"))


def _commit_id() -> Column:
    return _node_id()


def _grade(col: str, mapping: dict[str, str]) -> Column:
    out = None
    for k, v in mapping.items():
        out = (F.when(F.col(col) == k, F.lit(v)) if out is None
               else out.when(F.col(col) == k, F.lit(v)))
    return out


def all_findings(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Every finding of every rule, unranked."""
    f = []
    s = D.task_skew(spark, h).where(F.col("severity") != "ok")
    f.append(_finding(s, "task_skew", _stage_id(), _grade("severity", {"severe": "high", "moderate": "medium"}),
                      F.col("skew_ratio"), C.SKEW_MODERATE,
                      F.format_string("p95/p50 = %.2f over %d tasks", "skew_ratio", "n_tasks")))
    s = D.executor_gc_pressure(spark, h).where(F.col("severity") != "ok")
    f.append(_finding(s, "executor_gc_pressure", F.col("executor_id"),
                      _grade("severity", {"severe": "high", "concern": "medium"}), F.col("gc_share"),
                      C.GC_CONCERN, F.format_string("GC %.1f%% of task time", F.col("gc_share") * 100)))
    s = D.stage_gc_pressure(spark, h).where(F.col("severity") != "ok")
    f.append(_finding(s, "stage_gc_pressure", _stage_id(),
                      _grade("severity", {"severe": "high", "concern": "medium"}), F.col("gc_share"),
                      C.GC_CONCERN, F.format_string("GC %.1f%% of run time", F.col("gc_share") * 100)))
    s = D.shuffle_overhead(spark, h).where("flagged")
    f.append(_finding(s, "shuffle_overhead", _stage_id(), F.lit("medium"), F.col("ratio"),
                      C.SHUFFLE_OVER_INPUT, F.format_string("shuffle %d B over input %d B",
                                                            "shuffle_bytes", "input_bytes")))
    s = D.shuffle_fetch_wait(spark, h).where("flagged")
    f.append(_finding(s, "shuffle_fetch_wait", _stage_id(), F.lit("medium"), F.col("share"),
                      C.FETCH_WAIT_SHARE, F.format_string("fetch wait %d ms of %d ms", "fetch_wait_ms",
                                                          "run_ms")))
    s = D.spill(spark, h)
    f.append(_finding(s, "spill", _stage_id(), _grade("severity", {"severe": "high", "pressure": "medium"}),
                      F.col("disk_spill_bytes"), 0.0,
                      F.format_string("memory spill %d B, disk spill %d B", "memory_spill_bytes",
                                      "disk_spill_bytes")))
    # Stragglers are reported per stage attempt, so a huge stage gives one finding, not millions.
    s = D.stragglers(spark, h).groupBy(*STAGE).agg(
        F.count(F.lit(1)).alias("n"), F.max("ratio").alias("worst"), F.count_distinct("host").alias("hosts"))
    f.append(_finding(s, "stragglers", _stage_id(), F.lit("low"), F.col("worst"), C.STRAGGLER_FACTOR,
                      F.format_string("%d stragglers on %d hosts, worst %.1fx the stage median", "n",
                                      "hosts", "worst")))
    s = D.shuffle_partition_sizing(spark, h).where(F.col("sizing") != "ok")
    f.append(_finding(s, "shuffle_partition_sizing", _stage_id(),
                      _grade("sizing", {"too_few": "medium", "too_many": "low"}),
                      F.col("bytes_per_partition"), float(C.PARTITION_TARGET),
                      F.format_string("%s: suggest %d partitions (configured %s)", "sizing",
                                      "suggested", "configured")))
    s = D.executor_sizing(spark, h).where(F.col("verdict") != "ok")
    f.append(_finding(s, "executor_sizing", F.lit("attempt"),
                      _grade("verdict", {"pressure": "medium", "waste": "low"}), F.col("gb_per_core"),
                      C.MEMORY_PER_CORE_LOW, F.format_string("%.1f GiB per core", "gb_per_core")))
    s = D.serializer_check(spark, h).where("flagged")
    f.append(_finding(s, "serializer_check", F.lit("attempt"), F.lit("low"), F.lit(None), None,
                      F.col("serializer")))
    s = D.dynamic_allocation_check(spark, h).where(F.col("idle_executors") > 0)
    f.append(_finding(s, "dynamic_allocation_check", F.lit("attempt"), F.lit("low"),
                      F.col("idle_executors"), 0.0,
                      F.format_string("%d of %d executors ran no task (dynamic allocation %s)",
                                      "idle_executors", "n_executors", "dynamic_allocation")))
    s = D.large_partition(spark, h)
    f.append(_finding(s, "large_partition", _stage_id(), F.lit("high"), F.col("largest_bytes"),
                      float(C.LARGE_PARTITION), F.format_string("largest %s %d B", "kind", "largest_bytes")))
    s = D.wasted_cores(spark, h).where("flagged")
    f.append(_finding(s, "wasted_cores", F.lit("attempt"), F.lit("medium"), F.col("idle_rate"), C.IDLE_CORES,
                      F.format_string("%.0f%% of core time idle", F.col("idle_rate") * 100)))
    s = D.executor_memory(spark, h).where(F.col("verdict") != "ok")
    f.append(_finding(s, "executor_memory", F.lit("attempt"), _grade("verdict", {"under": "high", "over": "low"}),
                      F.col("use"), C.HEAP_LOW,
                      F.format_string("peak %.0f%% of heap; suggest %d B", F.col("use") * 100,
                                      "suggested_bytes")))
    s = D.driver_memory(spark, h).where("flagged")
    f.append(_finding(s, "driver_memory", F.lit("driver"), F.lit("high"), F.col("use"), C.DRIVER_HEAP_HIGH,
                      F.format_string("driver peak %.0f%% of heap", F.col("use") * 100)))
    s = D.inefficient_replace(spark, h)
    f.append(_finding(s, "inefficient_replace", _commit_id(), F.lit("medium"), F.col("files_share"),
                      C.REPLACE_FILES_SHARE, F.format_string("%s: %.0f%% files for %.0f%% records", "table_name",
                                                             F.col("files_share") * 100,
                                                             F.col("records_share") * 100)))
    s = D.bulk_replace(spark, h)
    f.append(_finding(s, "bulk_replace", _commit_id(), F.lit("low"), F.col("share"), C.BULK_REPLACE_SHARE,
                      F.format_string("%s %s replaced %.0f%% of files", "table_name", "operation",
                                      F.col("share") * 100)))
    s = P.broadcast_candidates(spark, h)
    f.append(_finding(s, "broadcast_candidates", _node_id(), F.lit("medium"), F.col("small_bytes"), None,
                      F.format_string("small side %d B, large side %d B", "small_bytes", "large_bytes")))
    s = P.broadcast_too_large(spark, h)
    f.append(_finding(s, "broadcast_too_large", _node_id(), F.lit("high"), F.col("data_size"),
                      float(C.BROADCAST_TOO_LARGE), F.format_string("broadcast %d B", "data_size")))
    s = P.large_cross_join(spark, h)
    f.append(_finding(s, "large_cross_join", _node_id(), F.lit("high"), F.col("product"), float(C.CROSS_JOIN_ROWS),
                      F.format_string("%s: %d x %d rows", "node_name", "left_rows", "right_rows")))
    s = P.long_filter(spark, h)
    f.append(_finding(s, "long_filter", _node_id(), F.lit("low"), F.col("condition_length"), float(C.LONG_FILTER),
                      F.format_string("condition of %d characters", "condition_length")))
    s = P.full_scan(spark, h)
    f.append(_finding(s, "full_scan", _node_id(), F.lit("medium"), F.lit(None), None,
                      F.concat(F.col("table_name"), F.lit(" scanned without a filter on "),
                               F.array_join("keys", ", "))))
    s = P.small_files_read(spark, h)
    f.append(_finding(s, "small_files_read", _node_id(), F.lit("medium"), F.col("mean_file_bytes"),
                      float(C.SMALL_FILE_MEAN), F.format_string("%d files, mean %.0f B", "files",
                                                                "mean_file_bytes")))
    s = P.small_files_written(spark, h)
    f.append(_finding(s, "small_files_written", _node_id(), F.lit("medium"), F.col("mean_file_bytes"),
                      float(C.SMALL_FILE_MEAN), F.format_string("%d files written; suggest %d",
                                                                "files", "suggested_files")))
    s = P.native_fallbacks(spark, h)
    f.append(_finding(s, "native_fallbacks", _node_id(), F.lit("low"), F.lit(None), None, F.col("node_name")))
    s = P.aqe_opportunities(spark, h)
    f.append(_finding(s, "aqe_opportunities", F.col("reason"), F.lit("medium"), F.col("evidence_count"), None,
                      F.format_string("%s (%d)", "reason", "evidence_count")))
    s = D.straggler_causes(spark, h).where(F.col("cause") != "unknown")
    f.append(_finding(s, "straggler_causes", F.concat_ws(":", "host", "cause"), F.lit("low"), F.col("n"), None,
                      F.format_string("%d stragglers on %s, likely cause %s", "n", "host", "cause")))
    execution = F.col("execution_id")
    s = P.aqe_effectiveness(spark, h).where(
        (F.col("final_smj") > 0) & (F.col("smj_to_bhj") == 0) & ~F.col("fewer_exchanges") & ~F.col("has_shuffle_read"))
    f.append(_finding(s, "aqe_effectiveness", execution, F.lit("low"), F.col("final_smj"), None,
                      F.format_string("%d sort-merge joins, none changed; %d exchanges", "final_smj",
                                      "final_exchanges")))
    s = P.native_coverage(spark, h).where(F.col("offloaded") & (F.col("share") < C.NATIVE_SHARE))
    f.append(_finding(s, "native_coverage", execution, F.lit("low"), F.col("share"), C.NATIVE_SHARE,
                      F.format_string("%d of %d operators ran natively", "n_native", "n_nodes")))
    s = (P.columnar_transitions(spark, h).where(F.col("boundary").isin(*P.TRANSITIONS))
         .groupBy(*EXECUTION).agg(F.sum("n").alias("n")))
    f.append(_finding(s, "columnar_transitions", execution, F.lit("low"), F.col("n"), None,
                      F.format_string("%d conversions between columns and rows", "n")))
    out = f[0]
    for part in f[1:]:
        out = out.unionByName(part)
    return out


def ranked_findings(spark: SparkSession, source) -> DataFrame:
    """All findings of all rules, ranked per attempt by severity."""
    h = RunHistory.of(spark, source)
    f = all_findings(spark, h)
    order = F.create_map(*[F.lit(x) for kv in SEVERITY_ORDER.items() for x in kv])
    w = Window.partitionBy(*ATTEMPT).orderBy(order[F.col("severity")], "rule", "entity_id")
    return f.withColumn("rank", F.row_number().over(w).cast("int")).select(
        *ATTEMPT, "rank", "severity", "rule", "entity_type", "entity_id", "value", "threshold",
        "evidence", "recommendation")


# Scorecard bands: metric -> (ok low, ok high, warning low, warning high); None is open.
BANDS = {
    "gc_share": (None, 0.05, None, 0.15),
    "task_skew": (None, 2.0, None, 5.0),
    "memory_spill_share": (None, 0.0, None, 0.10),
    "disk_spill_gb": (None, 0.0, None, 1.0),
    "shuffle_over_input": (None, 1.0, None, 3.0),
    "partition_mb": (64.0, 256.0, 16.0, 1024.0),
    "memory_per_core_gb": (4.0, 8.0, 2.0, 16.0),
    "mean_file_mb": (64.0, None, 3.0, None),
    "broadcast_mb": (None, 256.0, None, 1024.0),
    "cross_join_billion_rows": (None, 1.0, None, 10.0),
    "filter_length": (None, 500.0, None, 1000.0),
    "largest_partition_gb": (None, 2.0, None, 5.0),
    "idle_cores": (None, 0.20, None, 0.50),
    "executor_memory_use": (0.70, 0.90, 0.50, 0.95),
    "driver_heap_use": (None, 0.80, None, 0.95),
    "files_replaced_share": (None, 0.30, None, 0.60),
}


def _within(value: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (value >= lo)
    if hi is not None:
        cond = cond & (value <= hi)
    return cond


def grade(metric_col: Column, value: Column) -> Column:
    """'ok', 'warning' or 'critical' for a scorecard measure (null when the value is)."""
    out = F.when(value.isNull(), F.lit(None))
    for name, (ol, oh, wl, wh) in BANDS.items():
        is_metric = metric_col == name
        out = (out.when(is_metric & _within(value, ol, oh), F.lit("ok"))
               .when(is_metric & _within(value, wl, wh), F.lit("warning"))
               .when(is_metric, F.lit("critical")))
    return out


def _measure(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.select(*ATTEMPT, F.lit(name).alias("metric"), value.cast("double").alias("value"))


def scorecard_measures(spark: SparkSession, h: RunHistory) -> DataFrame:
    """The sixteen attempt-level measures graded by the scorecard."""
    st = h.table("run_stages").groupBy(*ATTEMPT).agg(
        F.sum("jvm_gc_ms").alias("gc"), F.sum("executor_run_ms").alias("run"),
        F.sum("memory_spill_bytes").alias("mem_spill"), F.sum("disk_spill_bytes").alias("disk_spill"),
        F.sum("input_bytes").alias("input"),
        F.sum(F.col("shuffle_read_bytes") + F.col("shuffle_write_bytes")).alias("shuffle"),
        F.sum(F.when(F.col("shuffle_read_bytes") > 0, F.col("shuffle_read_bytes"))).alias("read"),
        F.sum(F.when(F.col("shuffle_read_bytes") > 0, F.col("num_tasks"))).alias("read_tasks"))
    m = [
        _measure(st, "gc_share", D.ratio(F.col("gc"), F.col("run"))),
        _measure(st, "memory_spill_share", D.ratio(F.col("mem_spill"), F.col("input"))),
        _measure(st, "disk_spill_gb", F.col("disk_spill") / GIB),
        _measure(st, "shuffle_over_input", D.ratio(F.col("shuffle"), F.col("input"))),
        _measure(st, "partition_mb", D.ratio(F.col("read"), F.col("read_tasks")) / MIB),
    ]
    skew = D.task_skew(spark, h).groupBy(*ATTEMPT).agg(F.max("skew_ratio").alias("v"))
    m.append(_measure(skew, "task_skew", F.col("v")))
    m.append(_measure(D.executor_sizing(spark, h), "memory_per_core_gb", F.col("gb_per_core")))
    kept = effective_plan(h).where(~F.col("reused"))
    files = kept.select(*ATTEMPT, F.least(
        F.when(F.col("node_name").startswith("Scan "), D.ratio(metric("size of files read"), metric("number of files read"))),
        D.ratio(metric("written output"), metric("number of written files"))).alias("mean"))
    m.append(_measure(files.groupBy(*ATTEMPT).agg(F.min("mean").alias("v")), "mean_file_mb", F.col("v") / MIB))
    bx = kept.where(F.col("node_name").startswith("BroadcastExchange")
                    | F.col("node_name").startswith("ColumnarBroadcastExchange")).select(
        *ATTEMPT, metric("data size").alias("size"))
    m.append(_measure(bx.groupBy(*ATTEMPT).agg(F.max("size").alias("v")), "broadcast_mb", F.col("v") / MIB))
    cj = P._join_inputs(h, ["BroadcastNestedLoopJoin", "CartesianProduct"], "number of output rows")
    cj = cj.select(*ATTEMPT, (F.col("left").cast("double") * F.col("right").cast("double")).alias("p"))
    m.append(_measure(cj.groupBy(*ATTEMPT).agg(F.max("p").alias("v")), "cross_join_billion_rows",
                      F.col("v") / 1e9))
    fl = kept.where(F.col("node_name").startswith("Filter")).select(
        *ATTEMPT, F.char_length(F.when(F.instr("detail", " ") > 0,
                                       F.expr("substring(detail, instr(detail, ' ') + 1)"))
                                .otherwise(F.lit(""))).alias("n"))
    m.append(_measure(fl.groupBy(*ATTEMPT).agg(F.max("n").alias("v")), "filter_length", F.col("v")))
    t = D.tasks_with_metrics(h).select(*ATTEMPT, F.greatest(
        "metrics.input_bytes", "metrics.output_bytes",
        F.col("metrics.shuffle_local_bytes") + F.col("metrics.shuffle_remote_bytes"),
        "metrics.shuffle_write_bytes").alias("b"))
    m.append(_measure(t.groupBy(*ATTEMPT).agg(F.max("b").alias("v")), "largest_partition_gb",
                      F.col("v") / GIB))
    m.append(_measure(D.wasted_cores(spark, h), "idle_cores", F.col("idle_rate")))
    m.append(_measure(D.executor_memory(spark, h), "executor_memory_use", F.col("use")))
    m.append(_measure(D.driver_memory(spark, h), "driver_heap_use", F.col("use")))
    c = h.table("table_commits").where(F.col("files_before") > 0).select(
        *ATTEMPT, D.ratio(F.col("files_replaced"), F.col("files_before")).alias("s"))
    m.append(_measure(c.groupBy(*ATTEMPT).agg(F.max("s").alias("v")), "files_replaced_share", F.col("v")))
    out = m[0]
    for part in m[1:]:
        out = out.unionByName(part)
    return out.where(F.col("value").isNotNull())


def health_scorecard(spark: SparkSession, source) -> DataFrame:
    """Sixteen health measures per attempt graded OK, warning or critical."""
    h = RunHistory.of(spark, source)
    s = scorecard_measures(spark, h)
    return s.select(*ATTEMPT, "metric", "value", grade(F.col("metric"), F.col("value")).alias("grade"))
