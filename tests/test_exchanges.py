"""Repeated exchanges in plans made up for the tests."""

from __future__ import annotations

from runlens.plans.exchanges import fingerprints, repeated_exchanges
from tests.helpers import history


def plan(execution: int, *nodes: tuple, phase: str = "final", app: str = "a") -> list[dict]:
    """Nodes as (name, parent, child position, detail, metadata, data size)."""
    return [{"app_id": app, "attempt_id": None, "execution_id": execution, "phase": phase, "node_id": n, "parent_id": parent, "child_pos": pos,
             "node_name": name, "detail": detail, "metadata": metadata, "metrics": [("data size", size)] if size else []}
            for n, (name, parent, pos, detail, metadata, size) in enumerate(nodes)]


def found(spark, *plans: list[dict]) -> set:
    rows = repeated_exchanges(spark, history(spark, plan_nodes=[n for p in plans for n in p])).collect()
    return {(r.execution_id, r.node_id, r.node_name, r.n, r.n_executions, r.repeated_bytes) for r in rows}


def scan(parent: int, pos: int = 0, column: str = "x#1", metadata=None) -> tuple:
    return "Scan t", parent, pos, f"Scan t[{column}]", metadata, 0


def test_equal_subtrees_across_and_within_executions(spark):
    first = plan(1, ("Join", None, 0, "Join", None, 0), ("Exchange", 0, 0, "Exchange x#1, plan_id=5", None, 10), scan(1),
                 ("Exchange", 0, 1, "Exchange x#9, plan_id=6", {}, 20), scan(3, column="x#9", metadata={}))
    second = plan(2, ("Exchange", None, 0, "Exchange x#77, plan_id=8", None, 0), scan(0, column="x#77"))
    elsewhere = plan(2, ("Exchange", None, 0, "Exchange x#77, plan_id=8", None, 5), scan(0, column="x#77"), app="b")
    assert found(spark, first, second, elsewhere) == {(1, 1, "Exchange", 3, 2, 20)}


def test_shape_order_and_text_matter(spark):
    def two(execution: int, *leaves: tuple) -> list[dict]:
        return plan(execution, ("Exchange", None, 0, "E", None, 1), ("Union", 0, 0, "U", None, 0), *leaves)
    x, y = (lambda pos, parent=1: scan(parent, pos, "x")), (lambda pos, parent=1: scan(parent, pos, "y"))
    assert found(spark, two(1, x(0), y(1)), two(2, x(1), y(0)), two(3, x(0), y(0, 2)), two(4, x(0), ("Scan t", 1, 1, "Scan t[Y]", None, 0)),
                 two(5, x(0), ("Scan t", 1, 1, "Scan t[y]", {"k": "v"}, 0)), two(6, y(1), x(0))) == {(1, 0, "Exchange", 2, 2, 1)}


def test_reused_exchanges_and_initial_plans_do_not_count(spark):
    one = ("Exchange", None, 0, "E", None, 7)
    reused = plan(2, ("ReusedExchange", None, 0, "R", None, 0), ("Exchange", 0, 0, "E", None, 7))
    assert found(spark, plan(1, one), plan(1, one, phase="initial"), reused) == set()
    assert found(spark, plan(1, one), plan(3, one, phase="initial"), reused) == {(1, 0, "Exchange", 2, 2, 7)}


def test_nested_repeats_form_their_own_groups(spark):
    nested = (("Exchange", None, 0, "outer", None, 3), ("Agg", 0, 0, "A", None, 0), ("Exchange", 1, 0, "inner", None, 4), scan(2))
    assert found(spark, plan(1, *nested), plan(2, *nested)) == {(1, 0, "Exchange", 2, 2, 3), (1, 2, "Exchange", 2, 2, 4)}


def test_fingerprints_follow_the_tree():
    assert len(set(fingerprints([0, 1, 1], "abb"))) == 2
    assert fingerprints([0, 1, 2], "abc")[0] != fingerprints([0, 1, 1], "abc")[0]
