"""Writers: JSON records, raw event logs per attempt, and plan documents.

Every writer returns the written rows as a DataFrame read back from storage,
so a caller can check what landed.  Values of secret-like settings are
redacted before they leave the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT, EXECUTION
from runlens.history import RunHistory
from runlens.sources.eventlogs import event_lines
from runlens.sources.storage import fresh_dir

EVENT_LOG_COLUMNS = ["app_id", "attempt_id", "seq", "log_path", "line_no", "line"]


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines (nulls kept as explicit nulls) and read it back."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def export_json(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write the current attempts table as machine-readable JSON records."""
    from runlens.sources.capture import current_attempts
    h = RunHistory.of(spark, source)
    return write_json(current_attempts(h.table("app_attempts")), out or fresh_dir(spark, "json"))


def numbered_attempt_lines(h: RunHistory, app_ids: Iterable[str] | None = None,
                           partitions: int | None = None) -> DataFrame:
    """All lines of the chosen attempts, malformed included, with ``seq`` in file order.

    Lines are range-partitioned and sorted by (attempt, rolling index, path,
    line number) and stored with their partition and position, so a large
    attempt spreads over many partitions.  An attempt's offset in each
    partition is the count of its lines in earlier partitions, taken from a
    table of one row per (attempt, partition); no task ever holds a whole
    attempt or a whole file.
    """
    spark = h.spark
    lines = event_lines(h)
    if app_ids is not None:
        lines = lines.where(F.col("app_id").isin(list(app_ids)))
    order = [*ATTEMPT, "file_index", "log_path", "line_no"]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (lines.select(*order, F.col("json").alias("line"))
              .repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}))
    path = fresh_dir(spark, "numbered_lines")
    staged.write.parquet(path)
    stored = spark.read.schema(staged.schema).parquet(path)
    spans = stored.groupBy(*ATTEMPT, "_part").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*ATTEMPT).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return stored.join(spans, [*ATTEMPT, "_part"]).select(
        *ATTEMPT, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("seq"),
        "log_path", "line_no", "line")


def export_event_logs(spark: SparkSession, source, app_ids: Iterable[str] | None = None,
                      out: str | None = None, partitions: int | None = None) -> DataFrame:
    """Extract raw log lines of chosen applications, one gzip text folder per attempt.

    Rows are range-partitioned on ``(attempt, seq)``, so a large attempt is
    spread over several files whose part numbers follow line order; reading
    an attempt's files in name order yields its lines in original order.
    """
    h = RunHistory.of(spark, source)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered_attempt_lines(h, app_ids, n)
    path = out or fresh_dir(spark, "event_logs")
    (rows.repartitionByRange(n, *ATTEMPT, "seq").sortWithinPartitions(*ATTEMPT, "seq")
     .select(*ATTEMPT, "line").write.mode("overwrite").partitionBy(*ATTEMPT)
     .option("compression", "gzip").text(path))
    return rows.select(*EVENT_LOG_COLUMNS)


def export_plans(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write every execution's plan as text and as a graph document, by application."""
    from runlens.plans.text import plan_dot
    h = RunHistory.of(spark, source)
    sql = h.table("sql_runs").select(*EXECUTION, "plan_description").distinct()
    dots = plan_dot(spark, h)
    finals = dots.where(F.col("phase") == "final").select(*EXECUTION).distinct()
    chosen = dots.where(F.col("phase") == "final").unionByName(
        dots.where(F.col("phase") == "initial").join(finals, EXECUTION, "left_anti"))
    text = sql.select(*EXECUTION, F.lit("text").alias("format"),
                      F.col("plan_description").alias("content"))
    dot = sql.select(*EXECUTION).join(chosen.select(*EXECUTION, "dot"), EXECUTION, "left").select(
        *EXECUTION, F.lit("dot").alias("format"), F.col("dot").alias("content"))
    rows = text.unionByName(dot)
    path = out or fresh_dir(spark, "plans")
    rows.write.mode("overwrite").partitionBy("app_id").option("ignoreNullFields", "false").json(path)
    back = spark.read.schema(rows.schema).json(path)
    return back.select("app_id", "attempt_id", "execution_id", "format", "content")


# Expected-result SQL (DuckDB) for the exported rows.
def _export_sql() -> dict[str, str]:
    from runlens.sources.capture import LOAD_API_SNAPSHOTS_SQL
    from runlens.sources.eventlogs import EVENTS_CTE
    lines = EVENTS_CTE.replace("  WHERE f.ok)", "  )").replace(
        "json_extract_string(f.line, '$.Event') AS event", "f.line AS raw, f.ok")
    return {
        "export_json": LOAD_API_SNAPSHOTS_SQL,
        "export_event_logs": lines + """
, n AS (SELECT *, row_number() OVER (PARTITION BY app_id, attempt_id ORDER BY file_index, log_path, line_no) AS seq
        FROM ev)
SELECT app_id, attempt_id, seq, log_path, line_no, raw AS line FROM n
""",
    }


EXPORT_JSON_SQL = _export_sql()["export_json"]
EXPORT_EVENT_LOGS_SQL = _export_sql()["export_event_logs"]


def _export_plans_sql() -> str:
    from runlens.plans.text import PLAN_DOT_SQL
    return "WITH dots AS (" + PLAN_DOT_SQL.strip() + """),
fin AS (SELECT DISTINCT app_id, attempt_id, execution_id FROM dots WHERE phase = 'final'),
chosen AS (SELECT d.* FROM dots d LEFT JOIN fin USING (app_id, attempt_id, execution_id)
           WHERE d.phase = 'final' OR fin.execution_id IS NULL),
s AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id, plan_description FROM sql_runs)
SELECT app_id, attempt_id, execution_id, 'text' AS format, plan_description AS content FROM s
UNION ALL
SELECT s.app_id, s.attempt_id, s.execution_id, 'dot', c.dot FROM s
LEFT JOIN chosen c USING (app_id, attempt_id, execution_id)
"""


EXPORT_PLANS_SQL = _export_plans_sql()
