"""Critical paths and shuffle hotspots from small event logs made up for the tests."""

from __future__ import annotations

import json

from runlens.operators.stage_flow import job_critical_path, shuffle_hotspots
from tests.helpers import history

LOG = "hdfs:///spark-logs/app-1"


def stage(event: str, stage_id: int, parents: list[int], tasks: int = 1, attempt: int = 0) -> dict:
    return {"Event": f"SparkListenerStage{event}", "Stage Info": {"Stage ID": stage_id, "Stage Attempt ID": attempt,
                                                                  "Number of Tasks": tasks, "Parent IDs": parents}}


def task(task_id: int, stage_id: int, launch: int, finish: int, reason: str = "Success", written: int = 0, attempt: int = 0) -> dict:
    return {"Event": "SparkListenerTaskEnd", "Stage ID": stage_id, "Stage Attempt ID": attempt, "Task End Reason": {"Reason": reason},
            "Task Info": {"Task ID": task_id, "Launch Time": launch, "Finish Time": finish},
            "Task Metrics": {"Shuffle Write Metrics": {"Shuffle Bytes Written": written}}}


def job(job_id: int, stages: list[int], start: int, end: int | None, infos: list[dict] = ()) -> list[dict]:
    begun = {"Event": "SparkListenerJobStart", "Job ID": job_id, "Submission Time": start, "Stage IDs": stages, "Stage Infos": list(infos)}
    return [begun] + ([{"Event": "SparkListenerJobEnd", "Job ID": job_id, "Completion Time": end, "Job Result": {"Result": "JobSucceeded"}}] if end else [])


def logged(spark, events: list[dict]):
    start = {"Event": "SparkListenerApplicationStart", "App ID": "app-1", "Timestamp": 0}
    return history(spark, log_lines=[{"log_path": LOG, "line_no": n, "line": json.dumps(e)} for n, e in enumerate([start, *events], 1)])


def paths(spark, events: list[dict]) -> dict:
    return {r.job_id: (r.critical_ms, r.critical_stage_ids, r.share) for r in job_critical_path(spark, logged(spark, events)).collect()}


def test_diamond_takes_the_slower_side(spark):
    graph = [stage("Submitted", 1, []), stage("Submitted", 2, [1]), stage("Completed", 3, [1]), stage("Submitted", 4, [2, 3])]
    tasks = [task(1, 1, 10, 20), task(2, 2, 20, 70), task(3, 3, 20, 50), task(4, 3, 20, 25), task(5, 4, 70, 75), task(6, 3, 20, 99, "ExceptionFailure")]
    assert paths(spark, [*job(1, [1, 2, 3, 4], 0, 100), *graph, *tasks]) == {1: (65, [1, 2, 4], 0.65)}


def test_equal_chains_go_to_the_path_that_sorts_first(spark):
    graph = [stage("Submitted", s, p) for s, p in ((1, []), (2, [1]), (3, [1]), (4, [2, 3]), (5, []))]
    tasks = [task(s, s, 10, 20) for s in (1, 2, 3, 4)]
    # stage 5 has no parent and no task; stage 0 adds nothing, but its chain sorts before the one without it
    graph += [stage("Submitted", 0, []), stage("Submitted", 1, [0])]
    assert paths(spark, [*job(1, [5, 4, 3, 2, 1, 0], 0, 60), *graph, *tasks]) == {1: (30, [0, 1, 2, 4], 0.5)}


def test_only_the_jobs_own_stages_and_time_count(spark):
    infos = [{"Stage ID": 7, "Number of Tasks": 1, "Parent IDs": [6]}]
    tasks = [task(1, 6, 0, 50), task(2, 7, 100, 120), task(3, 7, 90, 99), task(4, 7, 200, 230), task(5, 7, 201, 900)]
    events = [*job(1, [7], 100, 200, infos), *job(2, [6, 7, 8], 0, 99), *job(3, [], 5, 5), *job(4, [6], 5, None), *tasks,
              task(6, 8, 50, 40)]
    assert paths(spark, events) == {1: (30, [7], 0.3), 2: (59, [6, 7], 59 / 99), 3: (0, [], None)}


def test_hotspots_rank_by_bytes_per_reading_task(spark):
    events = [stage("Submitted", 1, [], 4), stage("Submitted", 2, [1], 10), stage("Submitted", 2, [1], 3, attempt=1), stage("Submitted", 3, [1, 2, 3], 5),
              stage("Completed", 9, [2], 50), stage("Submitted", 4, [], 1), stage("Submitted", 5, [], 1),
              task(1, 1, 0, 9, written=600), task(2, 2, 0, 9, written=10), task(3, 2, 0, 9, written=500, attempt=1), task(4, 3, 0, 9, written=70),
              task(5, 4, 0, 9, written=80), task(6, 5, 0, 9)]
    found = shuffle_hotspots(spark, logged(spark, events + events)).orderBy("rank").collect()
    assert [(r["rank"], r.stage_id, r.stage_attempt, r.shuffle_write_bytes, r.reader_stage_ids, r.reader_tasks, r.bytes_per_reader_task) for r in found] == [
        (1, 2, 1, 500, [3], 5, 100.0), (2, 1, 0, 600, [2, 3], 15, 40.0), (3, 2, 0, 10, [3], 5, 2.0), (4, 4, 0, 80, [], 0, None), (5, 3, 0, 70, [], 0, None)]
