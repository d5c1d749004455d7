"""Event-log ingest and entity builders on a small made-up log.

Every log line below is invented for the test; it follows the listener-event
layout Spark writes.
"""

from __future__ import annotations

import json

from runlens.operators import entities
from runlens.plans import graph
from runlens.sources import eventlogs
from tests.helpers import history

ROLL = "s3a://logs/eventlog_v2_app-1_1"
SINGLE = "hdfs:///logs/application_7_0003_2"
ORPHAN = "s3a://logs/eventlog_v2_app-9"


def ev(name, **fields):
    return json.dumps({"Event": name, **fields})


def task_info(tid, launch, finish=0):
    return {"Task ID": tid, "Index": tid, "Attempt": 0, "Launch Time": launch, "Executor ID": "1",
            "Host": "h1", "Locality": "PROCESS_LOCAL", "Speculative": False,
            "Getting Result Time": 0, "Finish Time": finish, "Accumulables": []}


def metrics(run, deser=10, ser=5, gc=3):
    return {"Executor Deserialize Time": deser, "Executor Run Time": run, "JVM GC Time": gc,
            "Result Serialization Time": ser, "Memory Bytes Spilled": 0, "Disk Bytes Spilled": 0,
            "Shuffle Read Metrics": {"Local Bytes Read": 7, "Remote Bytes Read": 3, "Fetch Wait Time": 1},
            "Shuffle Write Metrics": {"Shuffle Bytes Written": 11},
            "Input Metrics": {"Bytes Read": 100}, "Output Metrics": {"Bytes Written": 0}}


def lines():
    plan = {"nodeName": "AdaptiveSparkPlan", "simpleString": "AdaptiveSparkPlan", "metadata": {},
            "metrics": [], "children": [
                {"nodeName": "Exchange", "simpleString": "Exchange x", "metadata": {},
                 "metrics": [{"name": "data size", "accumulatorId": 41, "metricType": "size"}],
                 "children": [{"nodeName": "ReusedExchange", "simpleString": "ReusedExchange",
                               "metadata": {}, "metrics": [], "children": []}]}]}
    first = [
        ev("SparkListenerLogStart", **{"Spark Version": "4.1.2"}),
        ev("SparkListenerApplicationStart", **{"App Name": "demo", "App ID": "app-1",
                                               "App Attempt ID": "1", "Timestamp": 1000, "User": "u"}),
        ev("SparkListenerJobStart", **{"Job ID": 0, "Submission Time": 1100, "Stage IDs": [1, 0],
                                       "Stage Infos": [{"Stage ID": 0, "Stage Attempt ID": 0},
                                                       {"Stage ID": 1, "Stage Attempt ID": 0}],
                                       "Properties": {"spark.sql.execution.id": "4"}}),
        ev("SparkListenerStageSubmitted", **{"Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0,
                                                            "Submission Time": 1200}}),
        ev("SparkListenerTaskStart", **{"Stage ID": 0, "Stage Attempt ID": 0, "Task Info": task_info(1, 1300)}),
        '{"Event":"SparkListenerTaskStart","Stage ID":0,"Sta',
        ev("SparkListenerTaskEnd", **{"Stage ID": 0, "Stage Attempt ID": 0, "Task Info": task_info(1, 1300, 1500),
                                      "Task End Reason": {"Reason": "Success"},
                                      "Task Executor Metrics": {"JVMHeapMemory": 0},
                                      "Task Metrics": metrics(run=150)}),
        ev("org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", executionId=4,
           description="q1", physicalPlanDescription="plan", sparkPlanInfo=plan, time=1050),
    ]
    second = [
        ev("SparkListenerTaskStart", **{"Stage ID": 0, "Stage Attempt ID": 0, "Task Info": task_info(2, 1400)}),
        ev("SparkListenerTaskEnd", **{"Stage ID": 0, "Stage Attempt ID": 0, "Task Info": task_info(2, 1400, 1450),
                                      "Task End Reason": {"Reason": "TaskKilled"},
                                      "Task Executor Metrics": {"JVMHeapMemory": 512},
                                      "Task Metrics": metrics(run=40)}),
        ev("SparkListenerTaskStart", **{"Stage ID": 0, "Stage Attempt ID": 0, "Task Info": task_info(3, 1460)}),
        ev("SparkListenerStageCompleted", **{"Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0,
                                                            "Submission Time": 1210, "Completion Time": 1600}}),
        ev("SparkListenerJobEnd", **{"Job ID": 0, "Completion Time": 1700,
                                     "Job Result": {"Result": "JobSucceeded"}}),
        ev("org.apache.spark.sql.execution.ui.SparkListenerDriverAccumUpdates", executionId=4,
           accumUpdates=[[41, 5], [41, 6]]),
        ev("org.apache.spark.sql.execution.ui.SparkListenerDriverAccumUpdates", executionId=4,
           accumUpdates=[[41, 5], [41, 6]]),
        ev("SparkListenerApplicationEnd", Timestamp=2000),
        "junk after a crash",
    ]
    single = [ev("SparkListenerApplicationStart", **{"App Name": "other", "App ID": "application_7_0003",
                                                     "App Attempt ID": "2", "Timestamp": 5, "User": "v"})]
    orphan = [ev("SparkListenerLogStart", **{"Spark Version": "3.5.0"}), '{"Event": 5}']
    rows = []
    for path, block in ((f"{ROLL}/events_1_app-1_1.zstd", first), (f"{ROLL}/events_2_app-1_1.zstd", second),
                        (SINGLE, single), (f"{ORPHAN}/events_1_app-9", orphan)):
        rows += [{"log_path": path, "line_no": i, "line": line} for i, line in enumerate(block, start=1)]
    return rows


def test_ingest_tags_rolling_files_and_quarantines(spark):
    h = history(spark, log_lines=lines())
    ev_rows = eventlogs.ingest_event_logs(spark, h).collect()
    assert len(ev_rows) == len(lines()) - 3
    tags = {(r["log_path"].split("/")[-1], r["app_id"], r["attempt_id"], r["file_index"]) for r in ev_rows}
    assert ("events_2_app-1_1.zstd", "app-1", "1", 2) in tags
    assert ("application_7_0003_2", "application_7_0003", "2", 0) in tags
    assert ("events_1_app-9", "app-9", "", 1) in tags
    bad = eventlogs.quarantine(h).collect()
    assert sorted(r["line_no"] for r in bad) == [2, 6, 9]


def test_tasks_stages_jobs_from_events(spark):
    h = history(spark, log_lines=lines())
    tasks = {r["task_id"]: r for r in entities.build_tasks(spark, h).collect()}
    assert (tasks[1]["status"], tasks[1]["duration_ms"], tasks[1]["scheduler_delay_ms"]) == ("SUCCESS", 200, 35)
    assert tasks[1]["shuffle_read_bytes"] == 10 and tasks[1]["heap_bytes"] is None
    assert tasks[2]["status"] == "KILLED" and tasks[2]["heap_bytes"] == 512
    assert tasks[3]["status"] == "RUNNING"
    assert [tasks[3][c] for c in ("run_ms", "duration_ms", "scheduler_delay_ms")] == [None] * 3
    stages = {r["stage_id"]: r for r in entities.build_stages(spark, h).collect()}
    assert stages[0]["status"] == "COMPLETE" and stages[0]["submit_ms"] == 1210
    assert (stages[0]["num_complete_tasks"], stages[0]["num_killed_tasks"]) == (1, 1)
    assert stages[0]["executor_run_ms"] == 190
    assert stages[1]["status"] == "SKIPPED" and stages[1]["executor_run_ms"] == 0
    jobs = entities.build_jobs(spark, h).collect()
    assert [(j["job_id"], j["status"], j["stage_ids"], j["execution_id"]) for j in jobs] == [
        (0, "SUCCEEDED", [0, 1], 4)]
    attempts = {r["app_id"]: r for r in entities.build_attempts(spark, h).collect()}
    assert attempts["app-1"]["duration_ms"] == 1000 and attempts["app-1"]["spark_version"] == "4.1.2"
    assert not attempts["application_7_0003"]["completed"]


def test_plan_graph_and_metrics(spark):
    h = history(spark, log_lines=lines())
    nodes = {r["node_id"]: r for r in graph.build_plan_graph(spark, h).collect()}
    assert [nodes[i]["node_name"] for i in range(3)] == ["AdaptiveSparkPlan", "Exchange", "ReusedExchange"]
    assert nodes[0]["last_descendant_id"] == 2 and nodes[1]["parent_id"] == 0
    assert [nodes[i]["reused"] for i in range(3)] == [False, False, True]
    m = graph.build_node_metrics(spark, h).collect()
    assert [(r["node_id"], r["metric"], r["value"]) for r in m] == [(1, "data size", 11)]


def test_resource_profiles_keep_the_last_event_of_a_profile(spark):
    def added(profile, executor, task):  # made-up events
        return json.dumps({"Event": "SparkListenerResourceProfileAdded", "Resource Profile Id": profile,
                           "Executor Resource Requests": executor, "Task Resource Requests": task})
    gpu = {"gpu": {"Resource Name": "gpu", "Amount": 2, "Discovery Script": "/find.sh", "Vendor": ""}}
    lines = [added(0, {"cores": {"Resource Name": "cores", "Amount": 4}}, {}), added(1, gpu, {}),
             added(0, {}, {"cpus": {"Resource Name": "cpus", "Amount": 0.5}}), added(2, {}, {})]
    h = history(spark, log_lines=[{"log_path": "/x/app-1", "line_no": n, "line": line} for n, line in enumerate(lines, 1)])
    got = sorted(tuple(r)[2:] for r in entities.resource_profiles(spark, h).collect())
    assert got == [(0, "task", "cpus", 0.5, None, None), (1, "executor", "gpu", 2.0, "/find.sh", "")]
