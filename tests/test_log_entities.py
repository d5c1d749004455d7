"""Executors, SQL executions, settings, cached RDDs and processes from a small event log made up for the tests."""

from __future__ import annotations

import json

import pytest

from runlens.operators import entities, listings
from tests.helpers import history

SQL = "org.apache.spark.sql.execution.ui.SparkListenerSQL"


def added(executor: str, at: int, host: str = "h1") -> dict:
    return {"Event": "SparkListenerExecutorAdded", "Timestamp": at, "Executor ID": executor, "Executor Info": {"Host": host, "Total Cores": 4}}


def ended(task_id: int, executor: str, reason: str, run: int, gc: int, heap: int) -> dict:
    return {"Event": "SparkListenerTaskEnd", "Stage ID": 1, "Stage Attempt ID": 0, "Task End Reason": {"Reason": reason},
            "Task Info": {"Task ID": task_id, "Executor ID": executor, "Launch Time": 100, "Finish Time": 100 + run}, "Task Executor Metrics": {"JVMHeapMemory": heap},
            "Task Metrics": {"Executor Run Time": run, "JVM GC Time": gc}}


def block(name: str, executor: str, memory: int, disk: int = 0) -> dict:
    return {"Event": "SparkListenerBlockUpdated", "Block Updated Info": {"Block Manager ID": {"Executor ID": executor}, "Block ID": name, "Memory Size": memory, "Disk Size": disk}}


def job(job_id: int, execution: int | None, result: str | None) -> list[dict]:
    start = {"Event": "SparkListenerJobStart", "Job ID": job_id, "Submission Time": 1, "Stage IDs": [], "Properties": {"spark.sql.execution.id": str(execution)} if execution else {}}
    return [start] + ([{"Event": "SparkListenerJobEnd", "Job ID": job_id, "Completion Time": 2, "Job Result": {"Result": result}}] if result else [])


def execution(number: int, end: int | None = None, error: str | None = None, later_plan: str | None = None) -> list[dict]:
    rows = [{"Event": SQL + "ExecutionStart", "executionId": number, "description": f"query {number}", "physicalPlanDescription": "first plan", "time": 10}]
    rows += [{"Event": SQL + "AdaptiveExecutionUpdate", "executionId": number, "physicalPlanDescription": later_plan}] if later_plan else []
    return rows + ([{"Event": SQL + "ExecutionEnd", "executionId": number, "time": end} | ({"errorMessage": error} if error is not None else {})] if end else [])


def settings(**spark: str) -> dict:
    return {"Event": "SparkListenerEnvironmentUpdate", "JVM Information": {"Java Version": "17"}, "Spark Properties": spark, "Classpath Entries": {"/x.jar": "System Classpath"}}


def process(port: int, logs: dict) -> dict:
    return {"Event": "SparkListenerMiscellaneousProcessAdded", "Process Id": "p1", "Info": {"Host": "h9", "Port": port, "Total Cores": 2, "Log Urls": logs}}


EVENTS = [{"Event": "SparkListenerApplicationStart", "App ID": "app-1", "Timestamp": 0},
          added("1", 50), added("2", 60, "h2"), {"Event": "SparkListenerExecutorRemoved", "Timestamp": 90, "Executor ID": "2", "Removed Reason": "idle"},
          ended(1, "1", "Success", 30, 3, 500), ended(2, "1", "ExceptionFailure", 20, 1, 900), ended(3, "1", "TaskKilled", 5, 0, 0),
          {"Event": "SparkListenerTaskStart", "Stage ID": 1, "Stage Attempt ID": 0, "Task Info": {"Task ID": 4, "Executor ID": "1", "Launch Time": 100}},
          block("rdd_7_0", "1", 10), block("rdd_7_0", "2", 20, 5), block("rdd_7_1", "1", 40), block("rdd_7_1", "1", 0), block("rdd_8_0", "1", 0), block("broadcast_1", "1", 9),
          *execution(1, 70, "", "last plan"), *execution(2, 15), *execution(3), *execution(4, 20, "it broke"),
          *job(1, 1, "JobSucceeded"), *job(2, 2, "JobFailed"), *job(3, 2, "JobSucceeded"), *job(4, 3, None), *job(5, None, "JobSucceeded"),
          settings(old="1"), settings(key=" Kept As It Is "), process(1, {}), process(8080, {"stdout": "u", "stderr": "v"})]
KEY = ("app-1", "")

EXPECTED = {
    entities.build_executors: [(*KEY, "1", "h1", 4, 50, None, True, 1, 1, 3, 55, 4, 900), (*KEY, "2", "h2", 4, 60, 90, False, 0, 0, 0, 0, 0, None)],
    entities.build_sql_executions: [
        (*KEY, 1, "COMPLETED", "query 1", 10, 60, "", "last plan", [1], [], []), (*KEY, 2, "FAILED", "query 2", 10, 5, None, "first plan", [3], [2], []),
        (*KEY, 3, "RUNNING", "query 3", 10, None, None, "first plan", [], [], [4]), (*KEY, 4, "FAILED", "query 4", 10, 10, "it broke", "first plan", [], [], [])],
    entities.build_properties: [(*KEY, "runtime", "Java Version", "17"), (*KEY, "spark", "key", " Kept As It Is "), (*KEY, "classpath", "/x.jar", "System Classpath")],
    entities.build_rdds: [(*KEY, 7, 1, 30, 5)],
    entities.build_processes: [(*KEY, "p1", "h9:8080", 2, ["stderr", "stdout"], True)],
    listings.list_processes: [(*KEY, "p1", "h9:8080", 2, True, "stderr, stdout")],
}


@pytest.fixture(scope="module")
def log(spark):
    lines = [json.dumps(e) for e in EVENTS for _ in (1, 2)]  # every line is repeated at the next number
    return history(spark, log_lines=[{"log_path": "hdfs:///spark-logs/app-1", "line_no": n, "line": line} for n, line in enumerate(lines, 1)])


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_values(spark, log, query):
    assert sorted((tuple(r) for r in query(spark, log).collect()), key=repr) == sorted(EXPECTED[query], key=repr)
