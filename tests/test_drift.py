"""Running medians and drift of recurring runs, on runs made up for the tests."""

from __future__ import annotations

import datetime
import random

from runlens.operators.drift import RunningMedian, run_drift
from tests.helpers import history


def test_running_median_equals_sorting_again():
    rng, median, seen = random.Random(5), RunningMedian(), []
    assert median.value() is None
    for _ in range(500):
        value = rng.randrange(40)
        median.add(value)
        seen.append(value)
        assert median.value() == sorted(seen)[len(seen) // 2]


def test_each_run_against_all_earlier_ones(spark):
    def run(app: str, name: str, start: int, duration: int | None, completed: bool = True, day: int = 2) -> dict:
        return {"app_id": app, "attempt_id": None, "app_name": name, "start_ms": start, "duration_ms": duration, "completed": completed,
                "fetched_at": datetime.datetime(2026, 1, day)}
    runs = [run("a", "Nightly", 1, 100), run("b", " nightly ", 2, 50), run("c", "nightly", 2, 96), run("d", "nightly", 3, 200), run("e", "nightly", 4, 0),
            run("f", "nightly", 5, None), run("g", "nightly", 5, -1), run("h", "nightly", 6, 10, completed=False), run("z", "other", 1, 5),
            run("d", "nightly", 3, 150, completed=False, day=1), run("d", "nightly", 3, 200)]
    found = {r.app_id: (r.run_number, r.median_ms, r.speedup, r.status) for r in run_drift(spark, history(spark, app_attempts=runs)).collect()}
    assert found == {"a": (1, None, None, "first"), "b": (2, 100, 2.0, "improved"), "c": (3, 100, 100 / 96, "neutral"), "d": (4, 96, 0.48, "regressed"),
                     "e": (5, 100, None, "neutral"), "z": (1, None, None, "first")}
