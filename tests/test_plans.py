"""Physical plan shapes that the library relies on for scale."""

from __future__ import annotations

from runlens import RunHistory
from runlens.operators import diagnostics, listings, summaries
from runlens.sources.snapshots import KEYS, normalise, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_task_pages_limit_each_stage_before_the_shuffle(spark, sf001):
    plan = _plan(listings.list_tasks(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_listings_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(listings.list_jobs(spark, sf001))
    assert "ReadSchema" in plan and "fetched_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_successful_task_filter_reaches_the_scan(spark, sf001):
    h = RunHistory.of(spark, sf001)
    plan = _plan(summaries.successful_tasks(h).select("task_id"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,SUCCESS)]" in plan


def test_no_cartesian_products(spark, sf001):
    for query in (diagnostics.straggler_causes, diagnostics.wasted_cores, summaries.application_summary):
        plan = _plan(query(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_rows_are_removed_with_one_sort(spark, sf001):
    for name in ("task_attempts", "run_stages"):
        table = read_table(spark, sf001, name)
        once = normalise(table.union(table), name)
        assert _plan(once).count("Sort [") == 1
        assert once.count() == table.select(*KEYS[name]).distinct().count()


def test_task_quantiles_do_not_multiply_tasks(spark, sf001):
    plan = _plan(summaries.task_quantiles(spark, sf001))
    assert "Window" not in plan and plan.rindex("Generate") < plan.index("Exchange")  # values become rows after the last shuffle
