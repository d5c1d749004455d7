"""Physical plan trees stored as node rows.

A plan arrives as rows ``(node_id, parent_id, child_pos)``.  Node ids are not
guaranteed to follow pre-order (adaptive plans insert wrapper nodes with new
ids), so the tree is walked once per plan to number nodes in pre-order and to
record each subtree's last pre-order number.  A subtree is then the id range
``[pre, last]``, and "first node below X having metric M" becomes a range
join on the plan key.

The walk runs in ``mapInPandas`` over partitions that hold whole plans (rows
hash-partitioned and sorted by plan): a plan holds at most a few thousand
nodes however large the fleet, so no unit of work grows with the data, and
the Python worker is called per Arrow batch rather than per plan.  Everything
else about plans is ordinary DataFrame work.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.keys import EXECUTION, PLAN
from runlens.history import RunHistory

_WALK_SCHEMA = ("app_id string, attempt_id string, execution_id bigint, phase string, "
                "node_id int, pre int, last int, depth int, reused boolean")


def preorder(nodes: pd.DataFrame, id_col: str = "node_id") -> pd.DataFrame:
    """Pre-order number, last descendant, depth and reused flag of each node.

    Children are visited by ``child_pos`` then id; nodes whose parent is
    missing are roots, visited by id.  ``reused`` marks a ReusedExchange node
    and every node below it.
    """
    ids = nodes[id_col].tolist()
    present = set(ids)
    kids: dict = {}
    roots = []
    order = nodes.sort_values(["child_pos", id_col], na_position="first")
    for nid, parent in zip(order[id_col], order["parent_id"]):
        if pd.isna(parent) or parent not in present or parent == nid:
            roots.append(nid)
        else:
            kids.setdefault(parent, []).append(nid)
    names = dict(zip(nodes[id_col], nodes["node_name"]))
    pre, last, depth, reused = {}, {}, {}, {}
    counter = 0
    for root in sorted(roots):
        stack = [(root, 0, False, False)]
        while stack:
            nid, d, inherited, done = stack.pop()
            if done:
                last[nid] = counter - 1
                continue
            if nid in pre:
                continue
            pre[nid] = counter
            counter += 1
            depth[nid] = d
            flag = inherited or names.get(nid) == "ReusedExchange"
            reused[nid] = flag
            stack.append((nid, d, flag, True))
            for child in reversed(kids.get(nid, [])):
                stack.append((child, d + 1, flag, False))
    # Nodes on a cycle (malformed input) are never reached from a root.
    for nid in ids:
        if nid not in pre:
            pre[nid] = counter
            last[nid] = counter
            depth[nid] = 0
            reused[nid] = names.get(nid) == "ReusedExchange"
            counter += 1
    return pd.DataFrame({
        id_col: ids, "pre": [pre[i] for i in ids], "last": [last[i] for i in ids],
        "depth": [depth[i] for i in ids], "reused": [reused[i] for i in ids]})


_WALK_COLUMNS = ["app_id", "attempt_id", "execution_id", "phase", "node_id", "pre", "last", "depth",
                 "reused"]


def _walk_plans(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk every plan in ``pdf`` (rows of whole plans)."""
    out = []
    for key, plan in pdf.groupby(PLAN, sort=False, dropna=False):
        walked = preorder(plan[["node_id", "parent_id", "child_pos", "node_name"]])
        for c, v in zip(PLAN, key):
            walked[c] = v
        out.append(walked)
    if not out:
        return pd.DataFrame(columns=_WALK_COLUMNS)
    return pd.concat(out, ignore_index=True)[_WALK_COLUMNS]


def _walk_partitions(batches):
    """Walk the plans of one partition, rows clustered and sorted by plan.

    A plan cut by an Arrow batch boundary is carried into the next batch, so
    every plan is walked whole and the Python worker is called once per
    batch, not once per plan.
    """
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf.iloc[-1]
        tail = pd.Series(True, index=pdf.index)
        for c in PLAN:
            tail &= pdf[c] == last[c]
        carry = pdf[tail]
        done = pdf[~tail]
        if not done.empty:
            yield _walk_plans(done)
    if carry is not None and not carry.empty:
        yield _walk_plans(carry)


def annotate(nodes: DataFrame) -> DataFrame:
    """Add ``pre``, ``last``, ``depth`` and ``reused`` to plan node rows.

    Rows are hash-partitioned by plan and sorted within partitions, so every
    plan sits whole in one partition; a partition holds many plans and is
    walked in a few Arrow batches.
    """
    skeleton = (nodes.select(*PLAN, "node_id", "parent_id", "child_pos", "node_name")
                .repartition(*PLAN).sortWithinPartitions(*PLAN))
    walked = skeleton.mapInPandas(_walk_partitions, _WALK_SCHEMA)
    return nodes.join(walked, PLAN + ["node_id"])


def plan_tree(h: RunHistory) -> DataFrame:
    """All captured plan nodes with their tree annotations.

    The walk runs once per history; the annotated nodes are stored and every
    plan rule reads the stored table.
    """
    return h.stored("plan_tree", lambda: annotate(h.table("plan_nodes")))


def effective_plan(h: RunHistory) -> DataFrame:
    """Each execution's final-phase nodes if it has any, else its initial ones."""
    def build():
        t = plan_tree(h)
        finals = t.where(F.col("phase") == "final").select(*EXECUTION).distinct()
        initial = t.where(F.col("phase") == "initial").join(finals, EXECUTION, "left_anti")
        return t.where(F.col("phase") == "final").unionByName(initial)
    return h.stored("effective_plan", build)


def metric(name: str) -> Column:
    """Value of the named metric in a node's ``metrics`` list (null if absent)."""
    found = F.filter("metrics", lambda m: m["name"] == name)
    return F.when(F.size(found) > 0, F.aggregate(found, F.lit(0).cast("long"),
                                                  lambda acc, m: acc + m["value"]))


def first_below(nodes: DataFrame, owners: DataFrame, value: str, out: str) -> DataFrame:
    """For each owner row with a subtree range ``[lo, hi]``, the ``value`` of the
    first node in pre-order inside the range whose ``value`` is not null.

    ``owners`` carries the plan key plus ``lo``, ``hi`` and its own key
    columns; the equi-join is per plan, so its groups stay plan-sized.
    """
    having = nodes.where(F.col(value).isNotNull()).select(*PLAN, "pre", value)
    keys = [c for c in owners.columns if c not in ("lo", "hi")]
    j = owners.join(having, PLAN).where((F.col("pre") >= F.col("lo")) & (F.col("pre") <= F.col("hi")))
    return j.groupBy(*keys).agg(F.min_by(value, "pre").alias(out))


def join_children(plan: DataFrame, join_names: list[str]) -> DataFrame:
    """Join nodes (not reused) named in ``join_names`` with their first two children's ranges."""
    joins = plan.where(F.col("node_name").isin(join_names) & ~F.col("reused")).select(
        *PLAN, F.col("node_id").alias("join_id"), F.col("node_name").alias("join_name"))
    kids = plan.where(F.col("child_pos").isin(0, 1)).select(
        *PLAN, F.col("parent_id").alias("join_id"), "child_pos",
        F.col("pre").alias("lo"), F.col("last").alias("hi"))
    return joins.join(kids, PLAN + ["join_id"])

