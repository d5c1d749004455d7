"""Markdown reports: one per application attempt, and one per compared run pair.

A report is assembled from per-attempt (or per-pair) aggregates: each section
is an ordered ``collect_list`` of lines joined with ``array_join``, so the
reports of a whole fleet are built in one job and written as text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.formatting import duration_text
from runlens.functions.keys import ATTEMPT
from runlens.history import RunHistory
from runlens.operators import compare as X
from runlens.operators import diagnostics as D
from runlens.operators.findings import SEVERITY_ORDER, _finding, _grade, _stage_id
from runlens.sources.storage import fresh_dir

PAIR = X.PAIR


def _lines(df: DataFrame, keys: list[str], order: Column, line: Column, name: str) -> DataFrame:
    """Per key, the lines in order joined by newlines."""
    return df.groupBy(*keys).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), line.alias("l")))),
        lambda x: x["l"]), "\n").alias(name))


def report_findings(spark: SparkSession, h: RunHistory) -> DataFrame:
    """Findings of the rules that read stages and settings."""
    parts = [
        _finding(D.spill(spark, h), "spill", _stage_id(),
                 _grade("severity", {"severe": "high", "pressure": "medium"}), F.col("disk_spill_bytes"),
                 0.0, F.format_string("memory spill %d B, disk spill %d B", "memory_spill_bytes",
                                      "disk_spill_bytes")),
        _finding(D.shuffle_overhead(spark, h).where("flagged"), "shuffle_overhead", _stage_id(),
                 F.lit("medium"), F.col("ratio"), 2.0,
                 F.format_string("shuffle %.1fx input", "ratio")),
        _finding(D.shuffle_partition_sizing(spark, h).where(F.col("sizing") != "ok"),
                 "shuffle_partition_sizing", _stage_id(),
                 _grade("sizing", {"too_few": "medium", "too_many": "low"}), F.col("bytes_per_partition"),
                 None, F.format_string("%s: suggest %d partitions", "sizing", "suggested")),
        _finding(D.executor_sizing(spark, h).where(F.col("verdict") != "ok"), "executor_sizing",
                 F.lit("attempt"), _grade("verdict", {"pressure": "medium", "waste": "low"}),
                 F.col("gb_per_core"), None, F.format_string("%.1f GiB per core", "gb_per_core")),
        _finding(D.serializer_check(spark, h).where("flagged"), "serializer_check", F.lit("attempt"),
                 F.lit("low"), F.lit(None), None, F.col("serializer")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def performance_report(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """One Markdown report per attempt: overview, findings, settings, queries, advice."""
    h = RunHistory.of(spark, source)
    a = h.attempts()
    head = a.select(*ATTEMPT, F.concat_ws(
        "\n", F.format_string("# Performance report: %s", F.col("app_name")), F.lit(""),
        F.lit("## Overview"),
        F.format_string("- Application: %s (attempt %s)", F.col("app_id"),
                        F.when(F.col("attempt_id") == "", F.lit("-")).otherwise(F.col("attempt_id"))),
        F.format_string("- User: %s, Spark %s", F.col("spark_user"), F.col("spark_version")),
        F.format_string("- Status: %s, duration %s",
                        F.when(F.col("completed"), F.lit("completed")).otherwise(F.lit("running")),
                        duration_text(F.col("duration_ms")))).alias("head"))
    f = report_findings(spark, h)
    sev = F.create_map(*[F.lit(x) for kv in SEVERITY_ORDER.items() for x in kv])
    findings = _lines(f, ATTEMPT, F.struct(sev[F.col("severity")], "rule", "entity_id"),
                      F.format_string("- [%s] %s %s: %s", "severity", "rule", "entity_id", "evidence"),
                      "findings")
    advice = _lines(f.select(*ATTEMPT, "rule", "recommendation").distinct(), ATTEMPT, F.col("rule"),
                    F.format_string("- %s: %s", "rule", "recommendation"), "advice")
    props = h.table("env_properties").where(
        (F.col("scope") == "spark") & X.is_performance_key(F.col("key")))
    config = _lines(props, ATTEMPT, F.col("key"), F.format_string("- `%s` = `%s`", "key", "value"), "config")
    q = X.query_runs(spark, h)
    queries = _lines(q, ATTEMPT, F.struct(F.length("query"), "query"),
                     F.format_string("| %s | %d | %s | %d |", "query", "execution_id",
                                     duration_text(F.col("duration_ms")), "n_runs"), "queries")
    j = (head.join(findings, ATTEMPT, "left").join(config, ATTEMPT, "left")
         .join(queries, ATTEMPT, "left").join(advice, ATTEMPT, "left"))
    report = F.concat_ws(
        "\n", "head", F.lit(""), F.lit("## Findings"), F.coalesce("findings", F.lit("- none")), F.lit(""),
        F.lit("## Performance settings"), F.coalesce("config", F.lit("- none set")), F.lit(""),
        F.lit("## Queries"), F.lit("| query | execution | duration | runs |"), F.lit("|---|---|---|---|"),
        F.coalesce("queries", F.lit("")), F.lit(""), F.lit("## Recommendations"),
        F.coalesce("advice", F.lit("- none")))
    result = j.select(*ATTEMPT, report.alias("report"))
    path = out or fresh_dir(spark, "reports")
    result.write.mode("overwrite").partitionBy("app_id").json(path)
    return spark.read.schema(result.schema).json(path).select(*result.columns)


def compare_benchmark_runs(spark: SparkSession, source, out: str | None = None,
                           pairs: DataFrame | None = None) -> DataFrame:
    """The whole comparison job: one Markdown report per run pair."""
    h = RunHistory.of(spark, source)
    p = pairs if pairs is not None else X.pair_runs(spark, h)
    totals = X.comparison_totals(spark, h, p)
    head = p.join(totals, PAIR, "left").select(*PAIR, F.concat_ws(
        "\n", F.format_string("# Run comparison: %s", F.col("app_name")), F.lit(""),
        F.format_string("Baseline `%s`, candidate `%s`.", F.col("baseline_app"), F.col("candidate_app")),
        F.lit(""), F.lit("## Totals"),
        F.format_string("- Matched total: %s → %s", duration_text(F.col("total_baseline_ms")),
                        duration_text(F.col("total_candidate_ms"))),
        F.format_string("- Overall speedup %.3f, geometric mean %.3f",
                        F.coalesce("overall_speedup", F.lit(float("nan"))),
                        F.coalesce("geomean_speedup", F.lit(float("nan")))),
        F.format_string("- Improved %d, neutral %d, regressed %d, unmatched %d",
                        *[F.coalesce(c, F.lit(0)) for c in ("n_improved", "n_neutral", "n_regressed",
                                                             "n_unmatched")])).alias("head"))
    top = _lines(X.top_changes(spark, h, 3, p), PAIR, F.struct("kind", "rank"),
                 F.format_string("- %s %d: %s (%+.1f s, speedup %.2f)", "kind", "rank", "query",
                                 "delta_s", "speedup"), "top")
    cfg = _lines(X.performance_config_diff(spark, h, p), PAIR, F.col("key"),
                 F.format_string("- `%s`: %s → %s (%s)", "key", F.coalesce("baseline_value", F.lit("unset")),
                                 F.coalesce("candidate_value", F.lit("unset")), "change"), "config")
    plans = _lines(X.plan_diff(spark, h, p), PAIR, F.struct("query", "node_name"),
                   F.format_string("- %s: %s %d → %d", "query", "node_name", "baseline_count",
                                   "candidate_count"), "plans")
    advice = _lines(X.comparison_advice(spark, h, p), PAIR, F.col("case"),
                    F.format_string("- %s: %s", "case", "advice"), "advice")
    j = (head.join(top, PAIR, "left").join(cfg, PAIR, "left").join(plans, PAIR, "left")
         .join(advice, PAIR, "left"))
    report = F.concat_ws(
        "\n", "head", F.lit(""), F.lit("## Top changes"), F.coalesce("top", F.lit("- none")), F.lit(""),
        F.lit("## Performance setting changes"), F.coalesce("config", F.lit("- none")), F.lit(""),
        F.lit("## Plan changes"), F.coalesce("plans", F.lit("- none")), F.lit(""),
        F.lit("## Advice"), F.coalesce("advice", F.lit("- none")))
    result = j.select(*PAIR, report.alias("report"))
    path = out or fresh_dir(spark, "comparisons")
    result.write.mode("overwrite").json(path)
    return spark.read.schema(result.schema).json(path)

