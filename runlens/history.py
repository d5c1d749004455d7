"""The input of every operator: one fleet's run history.

A :class:`RunHistory` names where the captured tables live (or holds them as
DataFrames, for tests and for callers that already have them) and keeps the
tables derived from them, so that a raw event log is parsed once per session
and every later operator reads the written result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.keys import ATTEMPT
from runlens.sources import snapshots
from runlens.sources.storage import fresh_dir

_OPEN: dict[tuple[str, str], RunHistory] = {}


class RunHistory:
    """Captured tables of a fleet plus the tables derived from them."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._given = dict(tables or {})
        self._cache: dict[str, DataFrame] = {}
        self._related: dict[str, RunHistory] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: str | RunHistory) -> RunHistory:
        """The history for a folder (one per session and folder) or as given."""
        if isinstance(source, RunHistory):
            return source
        key = (spark.sparkContext.applicationId, str(source))
        if key not in _OPEN:
            _OPEN[key] = cls(spark, str(source))
        return _OPEN[key]

    @classmethod
    def forget(cls, spark: SparkSession, source: str) -> None:
        """Drop the session's cached history of a folder, so the next use re-reads it."""
        _OPEN.pop((spark.sparkContext.applicationId, str(source)), None)

    def release(self) -> None:
        """Delete the folders this history stored in this run and forget its tables."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for key in [k for k in self._cache if k.endswith("@path")]:
            path = jvm.org.apache.hadoop.fs.Path(self._cache[key])
            path.getFileSystem(conf).delete(path, True)
        self._cache.clear()
        for other in self._related.values():
            other.release()
        self._related.clear()

    def raw(self, name: str) -> DataFrame:
        """A captured table as stored, with its fixed schema."""
        if name in self._given:
            return self._given[name]
        if self.root is None:
            raise KeyError(f"table {name!r} was not given")
        return snapshots.read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        """A captured table with attempt keys normalised and exact repeats removed.

        Tables that can hold repeated rows are de-duplicated once and stored,
        so the de-duplicating shuffle is not repeated by every query.
        """
        if name in snapshots.REPEATS:
            return self.stored(f"table_{name}", lambda: snapshots.normalise(self.raw(name), name))
        return snapshots.normalise(self.raw(name), name)

    def attempts(self) -> DataFrame:
        """Current state of every attempt: its latest capture."""
        return self.stored("current_attempts",
                           lambda: snapshots.latest_captures(self.table("app_attempts")))

    def latest_attempts(self) -> DataFrame:
        """Each application's latest attempt: largest start, ties by attempt id descending."""
        def build():
            a = self.attempts()
            best = a.groupBy("app_id").agg(
                F.max_by("attempt_id", F.struct("start_ms", "attempt_id")).alias("attempt_id"),
                F.count(F.lit(1)).cast("int").alias("n_attempts"))
            return a.join(best, ATTEMPT)
        return self.stored("latest_attempts", build)

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table computed once per history (kept as a lazy plan)."""
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def related(self, name: str, build: Callable[[], RunHistory]) -> RunHistory:
        """Another history derived from this one (such as the whole fleet's), built once."""
        if name not in self._related:
            self._related[name] = build()
        return self._related[name]

    def stored(self, name: str, build: Callable[[], DataFrame],
               partition_by: list[str] | None = None) -> DataFrame:
        """A table computed once, written to the shared folder and read back.

        Writing cuts the lineage: later jobs start from the stored files, so a
        lost executor never forces the whole chain to be recomputed.
        """
        if name not in self._cache:
            path = fresh_dir(self.spark, name)
            df = build()
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            back = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            self._cache[name] = restore_partition_values(back, partition_by or [])
            self._cache[name + "@path"] = path
        return self._cache[name]

    def stored_path(self, name: str) -> str:
        return self._cache[name + "@path"]


def restore_partition_values(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Partition folders store '' as null; turn the attempt key back into ''."""
    if "attempt_id" in partition_by:
        df = df.withColumn("attempt_id", F.coalesce("attempt_id", F.lit("")))
    return df
