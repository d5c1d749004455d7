"""Spark event logs: raw JSON lines to a typed, attempt-tagged events table.

Input is a table of ``(log_path, line_no, line)``, one row per line of every
log file (see :func:`read_log_files` for reading the files themselves).  Two
layouts exist:

* single-file logs, ``.../<app>[_<attempt>][.inprogress]``, whose own
  ``ApplicationStart`` names the attempt;
* rolling logs, ``.../eventlog_v2_<app>[_<attempt>]/events_<n>_...``, whose
  header events sit only in the first file; every file of the directory takes
  the attempt named by the directory's ``ApplicationStart``.

A directory (or single file) without an ``ApplicationStart`` takes the ids
from its name.  Lines that are not a JSON object with a string ``Event`` field
(torn, cut or junk lines) are set aside in a quarantine with their path, line
number and text.

The attempt of every line comes from a join with a small table of one row per
log directory.  Adaptive execution turns that join into a broadcast when the
directory table is small at run time, and splits the hot directory's
partition when it is not, so a log holding a third of all lines never lands
in one task.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.history import RunHistory

ROLLING = r"^(.*/eventlog_v2_[^/]+)/events_(\d+)_[^/]*$"
APP_START = "SparkListenerApplicationStart"
EVENT_COLUMNS = ["app_id", "attempt_id", "log_path", "file_index", "line_no", "event", "json"]
# Codec suffixes Spark appends to single-file event logs.
CODEC_SUFFIX = r"\.(zstd|zst|lz4|lzf|snappy|gz)$"


def with_log_dir(lines: DataFrame) -> DataFrame:
    """Add the log directory (or the file itself) and the rolling file index."""
    rolling_dir = F.regexp_extract("log_path", ROLLING, 1)
    index = F.regexp_extract("log_path", ROLLING, 2)
    return lines.withColumns({
        "log_dir": F.when(rolling_dir != "", rolling_dir).otherwise(F.col("log_path")),
        "file_index": F.when(rolling_dir != "", index.cast("int")).otherwise(F.lit(0)),
    })


def ids_from_name(log_dir: Column) -> tuple[Column, Column]:
    """Application and attempt ids spelled in a log file or directory name."""
    base = F.element_at(F.split(log_dir, "/"), -1)
    base = F.regexp_replace(base, r"^eventlog_v2_", "")
    base = F.regexp_replace(base, r"\.inprogress$", "")
    base = F.regexp_replace(base, CODEC_SUFFIX, "")
    yarn_app = F.regexp_extract(base, r"^(application_\d+_\d+)(?:_(.+))?$", 1)
    yarn_attempt = F.regexp_extract(base, r"^(application_\d+_\d+)(?:_(.+))?$", 2)
    other_app = F.regexp_extract(base, r"^(.+?)(?:_([^_]+))?$", 1)
    other_attempt = F.regexp_extract(base, r"^(.+?)(?:_([^_]+))?$", 2)
    app = F.when(yarn_app != "", yarn_app).when(other_app != "", other_app)
    attempt = F.when(yarn_app != "", yarn_attempt).otherwise(other_attempt)
    return app, attempt


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``event`` and a ``malformed`` flag to raw lines.

    A well-formed line is one JSON object, with nothing after it, whose
    ``Event`` field is a string.
    """
    # The line becomes the first of two array elements.  The second holds the line's hash, so that it is only found
    # where this function put it: after one whole value, with nothing between.
    mark = F.xxhash64("line")
    two = F.concat(F.lit("["), "line", F.lit(',{"Event":'), mark.cast("string"), F.lit("}]"))
    objects = F.from_json(two, "array<struct<Event: variant>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    event, after = F.get(objects, 0)["Event"], F.get(objects, 1)["Event"]
    ok = (F.size(objects) == 2) & (F.schema_of_variant(event) == "STRING") & (F.try_variant_get(after, "$", "long") == mark)
    return lines.withColumns({"event": F.when(ok, F.try_variant_get(event, "$", "string")),
                              "malformed": ~F.coalesce(ok, F.lit(False))})


def start_events(lines: DataFrame) -> DataFrame:
    """Every ApplicationStart with its log directory and place; only lines naming the event are parsed."""
    starts = with_log_dir(lines.where(F.col("line").contains(APP_START)))
    p = F.from_json("line", "Event STRING, `App ID` STRING, `App Attempt ID` STRING")
    return starts.withColumn("p", p).where(F.col("p.Event") == APP_START).select(
        "log_dir", "file_index", "line_no", "log_path",
        F.col("p.`App ID`").alias("start_app"), F.col("p.`App Attempt ID`").alias("start_attempt"))


def last_starts(starts: DataFrame) -> DataFrame:
    """One row per log directory: the ids of its last ApplicationStart in file order."""
    return starts.groupBy("log_dir").agg(F.max_by(
        F.struct("start_app", "start_attempt"), F.struct("file_index", "line_no", "log_path")).alias("s")).select(
        "log_dir", "s.start_app", "s.start_attempt", F.lit(True).alias("_has_start"))


def attempt_of_directories(lines: DataFrame) -> DataFrame:
    """One row per log directory holding an ApplicationStart: its app and attempt ids."""
    return last_starts(start_events(lines))


def attempt_columns() -> tuple[Column, Column]:
    """``app_id`` and ``attempt_id`` of a line joined with its directory's start event.

    The start event wins; without one, the ids spelled in the directory name.
    """
    name_app, name_attempt = ids_from_name(F.col("log_dir"))
    app = F.when(F.col("_has_start"), F.col("start_app")).otherwise(name_app)
    attempt = F.when(F.col("_has_start"), F.col("start_attempt")).otherwise(
        F.when(name_attempt != "", name_attempt))
    return app.alias("app_id"), F.coalesce(attempt, F.lit("")).alias("attempt_id")


def tag_lines(lines: DataFrame, directories: DataFrame) -> DataFrame:
    """Parse and tag every line with its attempt; malformed lines keep a flag."""
    parsed = parse_lines(with_log_dir(lines))
    j = parsed.join(directories, "log_dir", "left")
    return j.select(*attempt_columns(), "log_path", "file_index", "line_no", "event",
                    F.col("line").alias("json"), "malformed", "log_dir")


def event_lines(h: RunHistory) -> DataFrame:
    """All tagged lines of the history's event logs, stored once.

    The table is partitioned by quarantine flag and attempt; within each file
    rows are ordered by event name so that a reader of one event type skips
    the row groups of the others.
    """
    def build():
        lines = h.raw("log_lines")
        tagged = tag_lines(lines, attempt_of_directories(lines)).drop("log_dir")
        return tagged.sortWithinPartitions("malformed", "app_id", "attempt_id", "event",
                                           "file_index", "line_no")
    return h.stored("event_lines", build, partition_by=["malformed", "app_id", "attempt_id"])


def events(h: RunHistory) -> DataFrame:
    """The typed events table: one row per well-formed line."""
    return event_lines(h).where(~F.col("malformed")).select(*EVENT_COLUMNS)


def quarantine(h: RunHistory) -> DataFrame:
    """Malformed lines with their path, line number and text."""
    return event_lines(h).where(F.col("malformed")).select(
        "log_path", "line_no", F.col("json").alias("line"), "app_id", "attempt_id")


def ingest_event_logs(spark: SparkSession, source) -> DataFrame:
    """Raw event-log lines to typed, attempt-tagged events; malformed lines set aside."""
    return events(RunHistory.of(spark, source))


# Compressed logs still being written: Spark's text reader cannot decode them.
LIVE_COMPRESSED = r"\.(zstd|zst)\.inprogress$"
# Codecs this reader does not decode.
UNSUPPORTED_CODECS = r"\.(lz4|lzf|snappy)(\.inprogress)?$"
LINE_SCHEMA = "log_path string, line_no bigint, line string"
#: Lines handed to Spark at a time.
BLOCK_LINES = 10_000


def decoded_lines(name: str, log: BinaryIO) -> Iterator[str]:
    """The lines of one log, decoded while it is read.

    The name tells the codec.  A zstd log may hold several frames, and one still
    being written may end in a cut frame: it gives the lines it holds.
    """
    if re.search(UNSUPPORTED_CODECS, name):
        raise ValueError(f"event log {name} uses a codec this reader does not decode")
    if re.search(r"\.(zstd|zst)(\.inprogress)?$", name):
        import zstandard
        log = zstandard.ZstdDecompressor().stream_reader(log, read_across_frames=True)
    for line in io.TextIOWrapper(log, encoding="utf-8", errors="replace", newline="\n"):
        yield line.removesuffix("\n")


def line_blocks(rows: Iterator[tuple[str, int, str]]) -> Iterator[pd.DataFrame]:
    """``(log_path, line_no, line)`` rows in blocks, so that no log is held as a whole."""
    while block := list(islice(rows, BLOCK_LINES)):
        yield pd.DataFrame(block, columns=["log_path", "line_no", "line"])


def _decode_live(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of in-progress zstd logs."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from line_blocks((path, n, line) for n, line in enumerate(decoded_lines(path, io.BytesIO(content)), 1))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read event-log files under ``path`` as ``(log_path, line_no, line)``.

    Plain and finished zstd files are read by Spark's text reader; a
    compressed file cannot be split, so parallelism comes from the number of
    files, and a large plain file is read in several splits and still
    numbered correctly (see :func:`numbered_lines`).  In-progress zstd files
    are decoded from their bytes, one file per row.  Logs in other codecs are
    rejected rather than read as garbage.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    unsupported = files.where(F.col("path").rlike(UNSUPPORTED_CODECS)).select("path").limit(1).collect()
    if unsupported:
        raise ValueError(f"event log {unsupported[0][0]} uses a codec this reader does not decode")
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("log_path"),
                   F.col("_metadata.file_block_start").alias("block_start"), "value")
           .where(~F.col("log_path").rlike(LIVE_COMPRESSED)))
    live = (files.where(F.col("path").rlike(LIVE_COMPRESSED)).select("path", "content")
            .mapInPandas(_decode_live, LINE_SCHEMA))
    return numbered_lines(raw).unionByName(live)


def numbered_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of each file from 1 in file order.

    Rows of one split get consecutive ids; each split's first line number is
    the count of lines in the file's earlier splits, computed on a table of
    one row per split, so no task ever holds a whole file.
    """
    with_pos = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = with_pos.groupBy("log_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("log_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return with_pos.join(splits, ["log_path", "block_start"]).select(
        "log_path", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        F.col("value").alias("line"))


# Expected-result SQL (DuckDB) for the ingest: rolling files take their directory's
# ApplicationStart, single files their own, and a log without one its name.
EVENTS_CTE = r"""
WITH f0 AS (
  SELECT log_path, line_no, line,
         regexp_extract(log_path, '^(.*/eventlog_v2_[^/]+)/events_([0-9]+)_[^/]*$', 1) AS rdir,
         regexp_extract(log_path, '^(.*/eventlog_v2_[^/]+)/events_([0-9]+)_[^/]*$', 2) AS ridx
  FROM log_lines),
f AS (
  SELECT log_path, line_no, line,
         CASE WHEN rdir <> '' THEN rdir ELSE log_path END AS log_dir,
         CASE WHEN rdir <> '' THEN CAST(ridx AS INTEGER) ELSE 0 END AS file_index,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND coalesce(json_type(line, '$.Event') = 'VARCHAR', false)
              ELSE false END AS ok
  FROM f0),
st0 AS (
  SELECT log_dir, arg_max({'a': json_extract_string(line, '$."App ID"'),
                           'b': json_extract_string(line, '$."App Attempt ID"')},
                          (file_index, line_no, log_path)) AS s
  FROM f WHERE ok AND json_extract_string(line, '$.Event') = 'SparkListenerApplicationStart' GROUP BY 1),
st AS (SELECT log_dir, s.a AS sapp, s.b AS satt, true AS has_start FROM st0),
nm0 AS (
  SELECT DISTINCT log_dir,
         regexp_replace(regexp_replace(regexp_replace(string_split(log_dir, '/')[-1], '^eventlog_v2_', ''),
                                       '\.inprogress$', ''), '\.(zstd|zst|lz4|lzf|snappy|gz)$', '') AS base
  FROM f),
nm AS (
  SELECT log_dir,
         regexp_extract(base, '^(application_[0-9]+_[0-9]+)(?:_(.+))?$', 1) AS ya,
         regexp_extract(base, '^(application_[0-9]+_[0-9]+)(?:_(.+))?$', 2) AS yt,
         regexp_extract(base, '^(.+?)(?:_([^_]+))?$', 1) AS oa,
         regexp_extract(base, '^(.+?)(?:_([^_]+))?$', 2) AS ot
  FROM nm0),
ev AS (
  SELECT CASE WHEN st.has_start THEN st.sapp WHEN nm.ya <> '' THEN nm.ya WHEN nm.oa <> '' THEN nm.oa END AS app_id,
         coalesce(CASE WHEN st.has_start THEN st.satt
                       ELSE nullif(CASE WHEN nm.ya <> '' THEN nm.yt ELSE nm.ot END, '') END, '') AS attempt_id,
         f.log_path, f.file_index, f.line_no, json_extract_string(f.line, '$.Event') AS event, f.line AS json
  FROM f LEFT JOIN st USING (log_dir) LEFT JOIN nm USING (log_dir)
  WHERE f.ok)
"""

INGEST_EVENT_LOGS_SQL = EVENTS_CTE + "SELECT * FROM ev"


def read_event_logs(spark: SparkSession, path: str, quarantine_to: str | None = None) -> DataFrame:
    """Typed, attempt-tagged events of every event-log file under ``path``.

    Plain, zstd, rolling and in-progress logs are read with
    :func:`read_log_files`; malformed lines are written to ``quarantine_to``
    (JSON, with path and line number) when a folder is given.
    """
    return typed_events(read_log_files(spark, path), quarantine_to)


def typed_events(lines: DataFrame, quarantine_to: str | None) -> DataFrame:
    """Typed events of raw lines; malformed lines go to ``quarantine_to`` when it is given."""
    tagged = tag_lines(lines, attempt_of_directories(lines))
    if quarantine_to is not None:
        (tagged.where(F.col("malformed")).select("log_path", "line_no", F.col("json").alias("line"))
         .write.mode("overwrite").json(quarantine_to))
    return tagged.where(~F.col("malformed")).select(*EVENT_COLUMNS)
