"""Listings, links and summaries of a small fleet, made up for the tests, against values worked out by hand.

Application ``a`` failed once and runs again; ``b`` has finished.  Every captured row but those of attempts comes twice.
"""

from __future__ import annotations

import datetime

import pytest

from runlens.operators import diagnostics, links, listings, summaries
from tests.helpers import history, task


def attempt(app: str, attempt_id: str | None, name: str, start: int, end: int, duration: int, completed: bool, day: int, updated: int) -> dict:
    return {"app_id": app, "attempt_id": attempt_id, "app_name": name, "spark_user": f"user of {app}", "start_ms": start, "end_ms": end, "duration_ms": duration,
            "completed": completed, "spark_version": "3.5", "log_source": "hdfs", "fetched_at": datetime.datetime(2026, 1, day), "last_updated_ms": updated}


ATTEMPTS = [attempt("a", "1", "Daily", 100, 400, 300, True, 1, 400), attempt("a", "2", "old name", 500, -1, 100, False, 1, 600),
            attempt("a", "2", " Daily ", 500, -1, 200, False, 2, 700), attempt("b", None, "Daily", 500, 900, 400, True, 1, 900)]


def job(app: str, job_id: int, status: str, stage_ids: list[int], tasks: int, done: int, stages: tuple, name: str = "count", description: str | None = None) -> dict:
    completed, active, failed, skipped = stages
    return {"app_id": app, "attempt_id": "2" if app == "a" else None, "job_id": job_id, "name": name, "description": description, "status": status, "submit_ms": 510,
            "complete_ms": None if status == "RUNNING" else 560, "stage_ids": stage_ids, "num_tasks": tasks, "num_completed_tasks": done,
            "num_completed_stages": completed, "num_active_stages": active, "num_failed_stages": failed, "num_skipped_stages": skipped}


JOBS = [job("a", 1, "SUCCEEDED", [1, 2, 2], 5, 4, (1, 0, 1, 0), " ", "from SQL"), job("a", 2, "FAILED", [2, 9], 3, 1, (0, 1, 1, 2)), job("b", 1, "RUNNING", [], 2, 0, (0, 1, 0, 0))]


def stage(app: str, stage_id: int, stage_attempt: int, status: str, run: int, gc: int, done: str, times: tuple, volumes: tuple) -> dict:
    complete, tasks = map(int, done.split("/"))
    return {"app_id": app, "attempt_id": "2" if app == "a" else None, "stage_id": stage_id, "stage_attempt": stage_attempt, "name": f"stage {stage_id}", "status": status,
            "executor_run_ms": run, "jvm_gc_ms": gc, "num_complete_tasks": complete, "num_tasks": tasks, "submit_ms": times[0], "complete_ms": times[1],
            "memory_spill_bytes": 0, "disk_spill_bytes": 0} | dict(zip(("input_bytes", "output_bytes", "shuffle_read_bytes", "shuffle_write_bytes"), volumes))


STAGES = [stage("a", 1, 0, "COMPLETE", 40, 10, "2/2", (510, 530), (100, 5, 20, 30)), stage("a", 2, 0, "FAILED", 120, 0, "1/3", (530, 540), (0, 0, 0, 0)),
          stage("a", 2, 1, "COMPLETE", 40, 0, "3/3", (540, None), (7, 0, 1, 0)), stage("b", 1, 0, "SKIPPED", 0, 0, "0/4", (None, None), (0, 0, 0, 0))]


def executor(app: str, executor_id: str, active: bool, tasks: int, duration: int, removed: int | None = None) -> dict:
    return {"app_id": app, "attempt_id": "2" if app == "a" else None, "executor_id": executor_id, "host_port": f"h{executor_id}:1", "is_active": active, "total_cores": 4,
            "total_tasks": tasks, "failed_tasks": 1, "total_duration_ms": duration, "total_gc_ms": 3, "memory_used": 10, "max_memory": 20, "remove_ms": removed}


EXECUTORS = [executor("a", "driver", True, 0, 0), executor("a", "1", True, 3, 90), executor("a", "2", False, 0, 0, 550), executor("b", "driver", True, 0, 0)]
SQL = [{"app_id": app, "attempt_id": "2" if app == "a" else None, "execution_id": e, "status": status, "description": "d", "duration_ms": 9, "success_job_ids": good,
        "failed_job_ids": bad, "running_job_ids": running, "plan_description": ""}
       for app, e, status, good, bad, running in (("a", 5, "COMPLETED", [1, 1], None, [7]), ("a", 3, "FAILED", [], [2], []), ("b", 1, "RUNNING", [], [], []))]
SETTINGS = [{"app_id": app, "attempt_id": "2" if app == "a" else None, "scope": scope, "key": key, "value": value} for app, scope, key, value in (
    ("a", "spark", "spark.master", " yarn "), ("a", "spark", "spark.driver.memory", " 2g"), ("a", "spark", "spark.dynamicAllocation.enabled", " TRUE"),
    ("a", "spark", "spark.serializer", "org.x.Kryo"), ("a", "runtime", "Java Version", "17"), ("b", "runtime", "Java Home", "/jdk"), ("b", "system", "x", "y"))]


def tasks() -> list[dict]:
    return [task("a", "2", 1, 1, launch=510, finish=520, run_ms=10, gc_ms=1, shuffle_fetch_wait_ms=2), task("a", "2", 2, 1, launch=510, finish=530, run_ms=20, gc_ms=5),
            task("a", "2", 3, 2, status="FAILED", launch=530, finish=529, run_ms=0), task("a", "2", 4, 2, launch=530) | {"finish_ms": None, "status": "RUNNING", "metrics": None},
            task("a", "1", 1, 1, launch=110, finish=130), task("gone", None, 1, 1)]


EXPECTED = {
    listings.application_detail: [("a", "2", "Daily", "user of a", 500, None, 200, False, "3.5", 2), ("b", "", "Daily", "user of b", 500, 900, 400, True, "3.5", 1)],
    listings.list_attempts: [("a", "1", "COMPLETED", 100, 400, 300, "3.5", "hdfs", False), ("a", "2", "RUNNING", 500, None, 200, "3.5", "hdfs", True),
                             ("b", "", "COMPLETED", 500, 900, 400, "3.5", "hdfs", True)],
    listings.latest_applications: [(1, "a", " Daily ", 500)],
    listings.latest_attempt: [("a", "2", 1, 1, 0, "SUCCESS", 510, 520), ("a", "2", 2, 1, 0, "SUCCESS", 510, 530), ("a", "2", 3, 2, 0, "FAILED", 530, 529),
                              ("a", "2", 4, 2, 0, "RUNNING", 530, None)],
    listings.list_jobs: [("a", "2", 1, "SUCCEEDED", "from SQL", 510, 560, 5, 4, 2, "1, 2, 2"), ("a", "2", 2, "FAILED", "count", 510, 560, 3, 1, 4, "2, 9"),
                         ("b", "", 1, "RUNNING", "count", 510, None, 2, 0, 1, "")],
    listings.list_stages: [("a", "2", 1, 0, "stage 1", "COMPLETE", "2/2", 20, 100, 5, 20, 30), ("a", "2", 2, 0, "stage 2", "FAILED", "1/3", 10, 0, 0, 0, 0),
                           ("a", "2", 2, 1, "stage 2", "COMPLETE", "3/3", None, 7, 0, 1, 0), ("b", "", 1, 0, "stage 1", "SKIPPED", "0/4", None, 0, 0, 0, 0)],
    listings.list_executors: [("a", "2", "driver", "hdriver:1", True, 4, 0, 1, 0, 3, 10, 20), ("a", "2", "1", "h1:1", True, 4, 3, 1, 90, 3, 10, 20),
                              ("b", "", "driver", "hdriver:1", True, 4, 0, 1, 0, 3, 10, 20)],
    listings.list_sql: [("a", "2", 1, 3, "FAILED", "d", 9, 0, 1, 0), ("a", "2", 2, 5, "COMPLETED", "d", 9, 2, 0, 1), ("b", "", 1, 1, "RUNNING", "d", 9, 0, 0, 0)],
    listings.runtime_environment: [("a", "2", "17", None, None), ("b", "", None, "/jdk", None)],
    listings.spark_properties: [("a", "2", "spark.master", " yarn "), ("a", "2", "spark.driver.memory", " 2g"), ("a", "2", "spark.dynamicAllocation.enabled", " TRUE"),
                                ("a", "2", "spark.serializer", "org.x.Kryo")],
    listings.stage_detail: [("a", "2", 1, 0, "COMPLETE", 40, 10, 0, 0, [(1, "SUCCESS", "1", 10), (2, "SUCCESS", "1", 20)]),
                            ("a", "2", 2, 0, "FAILED", 120, 0, 0, 0, [(3, "FAILED", "1", None), (4, "RUNNING", "1", None)]),
                            ("a", "2", 2, 1, "COMPLETE", 40, 0, 0, 0, []), ("b", "", 1, 0, "SKIPPED", 0, 0, 0, 0, [])],
    links.job_stages: [("a", "2", 1, 1, 0, "COMPLETE", 2, 40), ("a", "2", 1, 2, 0, "FAILED", 3, 120), ("a", "2", 1, 2, 1, "COMPLETE", 3, 40),
                       ("a", "2", 2, 2, 0, "FAILED", 3, 120), ("a", "2", 2, 2, 1, "COMPLETE", 3, 40)],
    links.sql_job_ids: [("a", "2", 3, [2]), ("a", "2", 5, [1, 7]), ("b", "", 1, [])],
    links.sql_jobs: [("a", "2", 3, 2, "FAILED", 510, 560), ("a", "2", 5, 1, "SUCCEEDED", 510, 560)],
    summaries.summary_resources: [("a", "2", "2g", None, None, None, "true", "200", "Kryo", 2, 1), ("b", "", None, None, None, None, "false", "200", "JavaSerializer", 0, 0)],
    summaries.summary_workload: [("a", "2", "jobs", "FAILED", 1), ("a", "2", "jobs", "SUCCEEDED", 1), ("a", "2", "sql", "COMPLETED", 1), ("a", "2", "sql", "FAILED", 1),
                                 ("a", "2", "stages", "COMPLETE", 2), ("a", "2", "stages", "FAILED", 1), ("a", "2", "tasks", "COMPLETED", 5), ("a", "2", "tasks", "TOTAL", 8),
                                 ("b", "", "jobs", "RUNNING", 1), ("b", "", "sql", "RUNNING", 1), ("b", "", "stages", "SKIPPED", 1), ("b", "", "tasks", "COMPLETED", 0),
                                 ("b", "", "tasks", "TOTAL", 2)],
    summaries.application_summary: [("a", "1", "Daily", "user of a", "COMPLETED", 300, "3.5", None, 0, 0, 0, 0, 0, 0),
                                    ("a", "2", "Daily", "user of a", "RUNNING", 200, "3.5", " yarn ", 2, 3, 2, 5, 8, 2),
                                    ("b", "", "Daily", "user of b", "COMPLETED", 400, "3.5", None, 1, 1, 1, 0, 2, 0)],
    summaries.slowest_stage: [("a", "2", 1, 0, "stage 1", 40, 2, 100, 20, 30)],
    summaries.duration_breakdown: [("a", "2", 1, 0, 40, 0.2, 0.25, 50), ("a", "2", 2, 0, 120, 0.6, 0.0, 0), ("a", "2", 2, 1, 40, 0.2, 0.0, 1), ("b", "", 1, 0, 0, None, None, 0)],
    summaries.executor_balance: [("a", "2", 2, 1, 90, 45.0, 2.0)],
    diagnostics.stage_gc_pressure: [("a", "1", 1, 0, 0, 0, 20, 0.0, "ok"), ("a", "2", 1, 0, 5, 6, 30, 0.2, "concern"), ("gone", "", 1, 0, 0, 0, 100, 0.0, "ok")],
    diagnostics.shuffle_fetch_wait: [("a", "1", 1, 0, 0, 20, 0.0, False), ("a", "2", 1, 0, 2, 30, 2 / 30, False), ("a", "2", 2, 0, 0, 0, None, False),
                                     ("gone", "", 1, 0, 0, 100, 0.0, False)],
    diagnostics.dynamic_allocation_check: [("a", "2", "true", 2, 1), ("b", "", "false", 0, 0)],
}


@pytest.fixture(scope="module")
def fleet(spark):
    twice = {"run_jobs": JOBS, "run_stages": STAGES, "run_executors": EXECUTORS, "sql_runs": SQL, "env_properties": SETTINGS, "task_attempts": tasks()}
    return history(spark, app_attempts=ATTEMPTS, **{name: rows + rows for name, rows in twice.items()})


def plain(value):
    return [plain(v) for v in value] if isinstance(value, list) else tuple(value) if isinstance(value, tuple) else value


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_values(spark, fleet, query):
    found = sorted((tuple(plain(v) for v in row) for row in query(spark, fleet).collect()), key=repr)
    assert found == sorted(EXPECTED[query], key=repr)


def test_quantiles_of_each_metric(spark, fleet):
    found = {(r.metric, r.quantile): r.value for r in summaries.task_quantiles(spark, fleet).where("attempt_id = '2'").collect()}
    assert {q: found["duration", q] for q in (0.05, 0.25, 0.5, 0.75, 0.95)} == {0.05: 10, 0.25: 10, 0.5: 20, 0.75: 20, 0.95: 20}
    assert found["gc_ms", 0.5] == 5 and found["scheduler_delay", 0.95] == 0
    assert not any(metric.startswith(("input", "output", "shuffle")) for metric, _ in found)
