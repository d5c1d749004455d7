"""Downloaded event-log archives (ZIP bundles) to the typed events table.

The run-history service hands out an application's logs as one ZIP archive.
Many archives are read as binary files, one archive per row; each is opened
on an executor (``mapInPandas``), and its entries are decompressed and split
into lines as they are read.  The lines then go through exactly the same
parsing and attempt tagging as :mod:`runlens.sources.eventlogs`.

Entries may be plain or zstd, finished or still in progress.  Other Spark codecs
(lz4, lzf, snappy) are rejected with a clear error rather than parsed as garbage.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from runlens.sources.eventlogs import LINE_SCHEMA, decoded_lines, line_blocks, typed_events
from runlens.sources.storage import materialize


def archive_lines(archive_path: str, content: bytes) -> Iterator[tuple[str, int, str]]:
    """``(log_path, line_no, line)`` for every line of every file in one archive."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for info in z.infolist():
            if info.is_dir():
                continue
            path = f"{archive_path.rstrip('/')}/{info.filename}"
            with z.open(info) as entry:
                for i, line in enumerate(decoded_lines(path, entry), start=1):
                    yield path, i, line


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from line_blocks(archive_lines(path, content))


def archive_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all ``*.zip`` archives under ``path``, one archive per task."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_expand, LINE_SCHEMA)


def read_log_archives(spark: SparkSession, path: str, quarantine_to: str | None = None) -> DataFrame:
    """Typed events of every archive under ``path``.

    The archive root is an archive's own folder, so a rolling log inside an
    archive keeps its ``eventlog_v2_...`` directory and is tagged as a whole.
    Expanded lines are staged once in the shared folder, so archives are
    decompressed a single time however often the lines are read.  Malformed lines
    are written to ``quarantine_to`` (JSON, with path and line number) when a folder is given.
    """
    return typed_events(materialize(archive_log_lines(spark, path), "archive_lines"), quarantine_to)
