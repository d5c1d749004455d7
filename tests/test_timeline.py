"""Executor use per minute and day, on executors and tasks made up for the tests."""

from __future__ import annotations

import datetime

from runlens.operators.timeline import cluster_usage, executor_timeline
from tests.helpers import history, task

MINUTE, DAY = 60_000, 86_400_000


def executor(n: int, add: int, remove: int | None, cores: int = 2, app: str = "a") -> dict:
    return {"app_id": app, "attempt_id": None, "executor_id": "driver" if n == 0 else str(n), "total_cores": cores, "add_ms": add, "remove_ms": remove}


def run(task_id: int, launch: int, finish: int | None, **more) -> dict:
    return task("a", None, task_id, launch=launch, finish=finish or launch) | {"finish_ms": finish} | more


def timeline(spark, **tables) -> dict:
    found = executor_timeline(spark, history(spark, **tables)).orderBy("minute_ms").collect()
    return {r.minute_ms // MINUTE: (r.executors, r.core_ms, r.task_ms, r.waiting_ms) for r in found}


def test_intervals_are_cut_at_minute_borders(spark):
    stages = [{"app_id": "a", "attempt_id": None, "stage_id": 0, "stage_attempt": 0, "submit_ms": 50_000}]
    tasks = [run(1, 70_000, 190_000), run(1, 70_000, 190_000), run(2, 60_000, 60_000), run(3, 100_000, 90_000, task_attempt=1),
             run(4, 61_000, 62_000, speculative=True)]
    executors = [executor(0, 0, 10 * MINUTE), executor(1, 30_000, 120_000), executor(2, 5 * MINUTE, 5 * MINUTE + 1)]
    assert timeline(spark, run_stages=stages, task_attempts=tasks, run_executors=executors) == {
        0: (1, 60_000, 0, 20_000), 1: (1, 120_000, 51_000, 10_000), 2: (0, 0, 60_000, 0), 3: (0, 0, 10_000, 0), 4: (0, 0, 0, 0), 5: (1, 2, 0, 0)}


def test_missing_ends_and_tasks_of_several_days(spark):
    attempts = [{"app_id": "a", "attempt_id": None, "app_name": "x", "end_ms": -1, "last_updated_ms": 3 * DAY, "fetched_at": datetime.datetime(2026, 1, 1)}]
    found = timeline(spark, app_attempts=attempts, task_attempts=[run(1, MINUTE // 2, None, metrics=None)], run_executors=[executor(1, DAY, None, 4)])
    assert len(found) == 3 * DAY // MINUTE
    assert found[0] == (0, 0, 30_000, 0) and found[1440] == found[4319] == (1, 240_000, 60_000, 0)
    assert sum(r[2] for r in found.values()) == 3 * DAY - MINUTE // 2


def test_usage_per_day_user_and_name(spark):
    def capture(app: str, user: str, day: int) -> dict:
        return {"app_id": app, "attempt_id": None, "app_name": " Nightly ", "spark_user": user, "fetched_at": datetime.datetime(2026, 1, day)}
    hour = DAY // 24
    tables = {"app_attempts": [capture("a", "old", 1), capture("a", "ann", 2), capture("b", "ann", 1)],
              "env_properties": [{"app_id": "a", "attempt_id": None, "scope": "spark", "key": "spark.executor.memory", "value": " 4G"}],
              "run_executors": [executor(1, 23 * hour, 26 * hour), executor(1, 0, hour, 1, "b"), executor(1, 0, hour, 3, "c")],
              "task_attempts": [run(1, 23 * hour, 25 * hour, status="FAILED"), run(2, 24 * hour, 25 * hour)]}
    found = {tuple(r[:3]): tuple(r[3:]) for r in cluster_usage(spark, history(spark, **tables)).collect()}
    first, second = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
    assert found == {(first, "ann", "nightly"): (2, 3.0, 5.0, 1.0, 1.0), (second, "ann", "nightly"): (1, 4.0, 8.0, 2.0, 1.0), (first, "", ""): (1, 3.0, 1.0, 0.0, 0.0)}
