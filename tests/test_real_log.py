"""A real event log written by a local Spark session, read back and summarised.

The task quantiles computed from the parsed log must equal the ones that
session's own status store reported.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

from pyspark.sql.types import StructType

from runlens import RunHistory
from runlens.functions.quantiles import exact_quantiles
from runlens.operators import entities
from runlens.sources.eventlogs import read_log_files
from runlens.sources.snapshots import SCHEMAS

QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def test_quantiles_match_the_status_store(spark):
    log_dir = tempfile.mkdtemp(prefix="runlens-eventlog-")
    job = os.path.join(os.path.dirname(__file__), "status_store_job.py")
    done = subprocess.run([sys.executable, job, log_dir], capture_output=True, text=True, timeout=600)
    line = next(x for x in done.stdout.splitlines() if x.startswith("RESULT "))
    expected = json.loads(line[len("RESULT "):])
    lines = read_log_files(spark, log_dir)
    empty = {n: spark.createDataFrame([], StructType.fromDDL(SCHEMAS[n])) for n in SCHEMAS if n != "log_lines"}
    h = RunHistory(spark, None, {**empty, "log_lines": lines})
    attempts = entities.build_attempts(spark, h).collect()
    assert [(a["app_id"], a["completed"], a["spark_version"]) for a in attempts] == [
        (expected["app_id"], True, spark.version)]
    tasks = entities.build_tasks(spark, h).where("status = 'SUCCESS'")
    assert {r["stage_id"]: r["count"] for r in tasks.groupBy("stage_id").count().collect()} == {0: 13, 1: 13}
    for column, name in (("duration_ms", "duration"), ("run_ms", "run_ms")):
        got = {}
        for r in exact_quantiles(tasks, ["stage_id"], column, QUANTILES).collect():
            got.setdefault(str(r["stage_id"]), {})[r["quantile"]] = float(r["value"])
        for stage_id, summary in expected["stages"].items():
            assert [got[stage_id][q] for q in QUANTILES] == summary[name], (stage_id, column)
