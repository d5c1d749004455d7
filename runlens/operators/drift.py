"""Runs of a recurring application against all its earlier runs."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import config as C
from runlens.history import RunHistory

_RUN = "app_id string, app_name string, start_ms bigint, duration_ms bigint"


class RunningMedian:
    """The value at index ``floor(n / 2)`` of the ``n`` sorted values so far, in logarithmic time per value."""

    def __init__(self):
        self.low: list[int] = []  # the lower half, negated, so that its largest value comes first
        self.high: list[int] = []

    def add(self, value: int) -> None:
        if len(self.low) == len(self.high):
            heappush(self.high, -heappushpop(self.low, -value))
        else:
            heappush(self.low, -heappushpop(self.high, value))

    def value(self) -> int | None:
        return self.high[0] if self.high else None


def _earlier_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each run's number and the median of the runs before it; rows come sorted by name and start."""
    name, number, median = None, 0, RunningMedian()
    for batch in batches:
        numbers, medians = [], []
        for own, duration in zip(batch["app_name"].to_pylist(), batch["duration_ms"].to_pylist()):
            if own != name:
                name, number, median = own, 0, RunningMedian()
            number += 1
            numbers.append(number)
            medians.append(median.value())
            median.add(duration)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int32()), pa.array(medians, pa.int64())],
                                         [*batch.schema.names, "run_number", "median_ms"])


def run_drift(spark: SparkSession, source) -> DataFrame:
    """Each completed run with the median duration of all earlier runs of its name, and whether it got slower.

    A name's runs pass through one task in order of their start, where the
    median keeps one number per run.
    """
    h = RunHistory.of(spark, source)
    runs = h.latest_attempts().where("completed and duration_ms >= 0").select(
        "app_id", F.lower(F.trim("app_name")).alias("app_name"), "start_ms", "duration_ms")
    found = (runs.repartition("app_name").sortWithinPartitions("app_name", "start_ms", "app_id")
             .mapInArrow(_earlier_medians, f"{_RUN}, run_number int, median_ms bigint"))
    speedup = F.try_divide(F.col("median_ms").cast("double"), F.nullif("duration_ms", F.lit(0)).cast("double"))
    status = (F.when(F.col("run_number") == 1, "first").when(F.col("speedup") > C.IMPROVED, "improved")
              .when(F.col("speedup") < C.REGRESSED, "regressed").otherwise("neutral"))
    return found.withColumn("speedup", speedup).select(
        "app_id", "app_name", "run_number", "start_ms", "duration_ms", "median_ms", "speedup", status.alias("status"))


# Expected-result SQL (DuckDB): sorts all earlier runs again for each run.
RUN_DRIFT_SQL = """
WITH cur AS (
  SELECT app_id, coalesce(attempt_id, '') AS attempt_id, arg_max({'n': app_name, 's': start_ms, 'd': duration_ms, 'c': completed},
                                                                  (fetched_at, last_updated_ms)) AS r
  FROM app_attempts GROUP BY ALL),
latest AS (SELECT app_id, arg_max(r, (r.s, attempt_id)) AS r FROM cur GROUP BY app_id),
g AS (SELECT app_id, lower(trim(r.n)) AS app_name, r.s AS start_ms, r.d AS duration_ms FROM latest WHERE r.c AND r.d >= 0),
n AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS run_number,
             list(duration_ms) OVER (PARTITION BY app_name ORDER BY start_ms, app_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM g WINDOW w AS (PARTITION BY app_name ORDER BY start_ms, app_id)),
m AS (SELECT *, list_sort(before)[len(before) // 2 + 1] AS median_ms FROM n),
s AS (SELECT *, median_ms / nullif(duration_ms, 0) AS speedup FROM m)
SELECT app_id, app_name, run_number, start_ms, duration_ms, median_ms, speedup,
       CASE WHEN run_number = 1 THEN 'first' WHEN speedup > 1.05 THEN 'improved' WHEN speedup < 0.95 THEN 'regressed' ELSE 'neutral' END AS status
FROM s
"""
