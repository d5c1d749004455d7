"""Whole-fleet diagnosis joins captured attempts with attempts known only from logs.

All rows and log lines are made up for the test.
"""

from __future__ import annotations

import json

from runlens.operators import fleet, listings
from tests.helpers import history


def _ev(name, **fields):
    return json.dumps({"Event": name, **fields})


def _log():
    path = "hdfs:///logs/app-7_1"
    info = {"Task ID": 1, "Index": 0, "Attempt": 0, "Launch Time": 10, "Finish Time": 20, "Executor ID": "1",
            "Host": "h", "Speculative": False, "Getting Result Time": 0}
    metrics = {"Executor Run Time": 10, "Executor Deserialize Time": 0, "Result Serialization Time": 0,
               "JVM GC Time": 0, "Memory Bytes Spilled": 500, "Disk Bytes Spilled": 200,
               "Shuffle Read Metrics": {"Local Bytes Read": 0, "Remote Bytes Read": 0},
               "Shuffle Write Metrics": {"Shuffle Bytes Written": 0}, "Input Metrics": {"Bytes Read": 0}}
    lines = [
        _ev("SparkListenerApplicationStart", **{"App ID": "app-7", "App Attempt ID": "1", "App Name": "x",
                                                "Timestamp": 1, "User": "u"}),
        _ev("SparkListenerStageSubmitted", **{"Stage Info": {"Stage ID": 3, "Stage Attempt ID": 0}}),
        _ev("SparkListenerTaskEnd", **{"Stage ID": 3, "Stage Attempt ID": 0, "Task Info": info,
                                       "Task End Reason": {"Reason": "Success"}, "Task Metrics": metrics}),
        _ev("SparkListenerStageCompleted", **{"Stage Info": {"Stage ID": 3, "Stage Attempt ID": 0}}),
    ]
    return [{"log_path": path, "line_no": i, "line": line} for i, line in enumerate(lines, start=1)]


def test_findings_cover_captured_and_log_only_attempts(spark):
    stage = {"app_id": "app-1", "attempt_id": None, "stage_id": 5, "stage_attempt": 0, "status": "COMPLETE",
             "num_tasks": 1, "executor_run_ms": 10, "jvm_gc_ms": 0, "input_bytes": 0, "output_bytes": 0,
             "shuffle_read_bytes": 0, "shuffle_write_bytes": 0, "memory_spill_bytes": 10,
             "disk_spill_bytes": 0}
    h = history(spark, run_stages=[stage], log_lines=_log())
    spills = {(r["app_id"], r["entity_id"], r["severity"])
              for r in fleet.fleet_diagnosis(spark, h).where("rule = 'spill'").collect()}
    assert spills == {("app-1", "5.0", "medium"), ("app-7", "3.0", "high")}


def test_display_shows_status_and_clips(spark):
    h = history(spark, run_jobs=[{"app_id": "a", "attempt_id": "1", "job_id": 1, "name": " ",
                                  "description": "d" * 60, "status": "succeeded", "submit_ms": 0,
                                  "complete_ms": 1500, "num_tasks": 12345, "num_completed_tasks": 1234,
                                  "stage_ids": []}])
    row = listings.display_jobs(spark, h).collect()[0]
    assert row["status"] == "succeeded" and row["name"] == "d" * 50
    assert row["submitted"] == "N/A" and row["duration"] == "1.5s" and row["tasks"] == "1,234/12,345"
