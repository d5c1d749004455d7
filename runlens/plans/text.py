"""Plan text and plan graph documents.

Stored plan descriptions of adaptive executions hold ``== Initial Plan ==``
and ``== Final Plan ==`` sections.  Sections are found with one regular
expression split per plan and numbered with array functions inside the row,
so splitting the plans of a whole fleet needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.keys import EXECUTION, PLAN
from runlens.history import RunHistory

# A section marker line: optional "+", optional "-", then "== Initial Plan ==" or
# "== Final Plan ==" (an indented "+- ==" line is not a marker).  [^\S\n] is
# white space other than a line break, so a match never spans two lines.
_WS = r"[^\S\n]*"
MARKER = rf"^\+?-?{_WS}=={_WS}(Initial|Final) Plan{_WS}=="
SECTION_SPLIT = rf"\n(?=\+?-?{_WS}=={_WS}(?:Initial|Final) Plan{_WS}==)"
LABEL_LIMIT = 80
LABEL_CUT = 77


def _chunks(plan: Column) -> Column:
    """Plan text cut before every marker line; the first chunk may be a preamble."""
    return F.split(F.coalesce(plan, F.lit("")), SECTION_SPLIT, -1)


def _sections(plan: Column) -> Column:
    """Array of ``struct(kind, ordinal, text)`` in text order."""
    kinds = F.transform(_chunks(plan), lambda c: F.struct(
        F.lower(F.regexp_extract(c, MARKER, 1)).alias("kind"), c.alias("text")))
    marked = F.filter(kinds, lambda s: s["kind"] != "")
    return F.transform(marked, lambda s, i: F.struct(
        s["kind"].alias("kind"),
        F.size(F.filter(F.slice(marked, 1, i + 1), lambda p: p["kind"] == s["kind"]))
        .cast("int").alias("ordinal"),
        s["text"].alias("text")))


def plan_sections(spark: SparkSession, source) -> DataFrame:
    """Every stored plan text split into initial and final sections, numbered per kind."""
    h = RunHistory.of(spark, source)
    sql = h.table("sql_runs").select(*EXECUTION, _sections(F.col("plan_description")).alias("s"))
    return sql.select(*EXECUTION, F.inline("s"))


def plan_view(spark: SparkSession, source, view: str = "full") -> DataFrame:
    """Per execution the full, initial or final plan text, with adaptivity and section count."""
    if view not in ("full", "initial", "final"):
        raise ValueError("view must be one of full, initial, final")
    h = RunHistory.of(spark, source)
    full = F.coalesce(F.col("plan_description"), F.lit(""))
    sql = h.table("sql_runs").select(*EXECUTION, full.alias("full"),
                                     _sections(F.col("plan_description")).alias("s"))
    if view == "full":
        text = F.col("full")
    else:
        picked = F.transform(F.filter("s", lambda x: x["kind"] == view), lambda x: x["text"])
        text = F.when(F.size(picked) > 0, F.array_join(picked, "\n\n")).otherwise(F.col("full"))
    return sql.select(*EXECUTION, F.lit(view).alias("view"), text.alias("text"),
                      (F.size("s") > 0).alias("is_adaptive"),
                      F.size("s").cast("int").alias("section_count"))


def dot_label(name: Column) -> Column:
    """Node label: cut to 77 characters plus '...' when over 80, then quotes escaped."""
    cut = F.when(F.char_length(name) > LABEL_LIMIT,
                 F.concat(F.substring(name, 1, LABEL_CUT), F.lit("..."))).otherwise(name)
    return F.replace(cut, F.lit('"'), F.lit('\\"'))


def plan_dot(spark: SparkSession, source) -> DataFrame:
    """One Graphviz document per execution and phase."""
    h = RunHistory.of(spark, source)
    return h.derived("plan_dot", lambda: _plan_dot(h))


def _plan_dot(h: RunHistory) -> DataFrame:
    nodes = h.table("plan_nodes").select(*PLAN, "node_id", "parent_id", "node_name").distinct()
    node_line = F.struct(F.col("node_id"), F.format_string(
        'n%d [label="%s"];', F.col("node_id"), dot_label(F.col("node_name"))).alias("line"))
    edge_line = F.when(F.col("parent_id").isNotNull(), F.struct(
        F.col("parent_id"), F.col("node_id"),
        F.format_string("n%d -> n%d;", F.col("node_id"), F.col("parent_id")).alias("line")))
    g = nodes.groupBy(*PLAN).agg(F.array_sort(F.collect_list(node_line)).alias("n"),
                                 F.array_sort(F.collect_list(edge_line)).alias("e"))
    lines = F.concat(
        F.array(F.format_string("digraph plan_%d {", F.col("execution_id"))),
        F.transform("n", lambda x: x["line"]), F.transform("e", lambda x: x["line"]),
        F.array(F.lit("}")))
    return g.select(*PLAN, F.array_join(lines, "\n").alias("dot"))



# Expected-result SQL (DuckDB).  Lines are numbered, a marker line opens a section,
# and sections are numbered per kind in text order.
_SECTIONS_CTE = r"""
WITH s AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id,
                  coalesce(plan_description, '') AS plan FROM sql_runs),
l AS (SELECT app_id, attempt_id, execution_id, unnest(string_split(plan, chr(10))) AS line,
             unnest(range(1, len(string_split(plan, chr(10))) + 1)) AS pos FROM s),
m AS (SELECT *, lower(regexp_extract(line, '^\+?-?[ \t\r\f\v]*==[ \t\r\f\v]*(Initial|Final) Plan[ \t\r\f\v]*==', 1))
                AS kind FROM l),
k AS (SELECT *, count(*) FILTER (WHERE kind <> '') OVER (PARTITION BY app_id, attempt_id, execution_id ORDER BY pos)
                AS sec FROM m),
secs AS (
  SELECT app_id, attempt_id, execution_id, sec, max(kind) FILTER (WHERE kind <> '') AS kind,
         string_agg(line, chr(10) ORDER BY pos) AS text
  FROM k WHERE sec > 0 GROUP BY ALL),
num AS (SELECT *, CAST(row_number() OVER (PARTITION BY app_id, attempt_id, execution_id, kind ORDER BY sec) AS INTEGER)
                  AS ordinal FROM secs)
"""

PLAN_SECTIONS_SQL = _SECTIONS_CTE + """
SELECT app_id, attempt_id, execution_id, kind, ordinal, text FROM num
"""

PLAN_VIEW_SQL = _SECTIONS_CTE + """
, n AS (SELECT app_id, attempt_id, execution_id, count(*) AS c FROM num GROUP BY ALL)
SELECT s.app_id, s.attempt_id, s.execution_id, 'full' AS view, s.plan AS text, coalesce(n.c, 0) > 0 AS is_adaptive,
       CAST(coalesce(n.c, 0) AS INTEGER) AS section_count
FROM s LEFT JOIN n USING (app_id, attempt_id, execution_id)
"""

PLAN_DOT_SQL = """
WITH n AS (SELECT DISTINCT app_id, coalesce(attempt_id, '') AS attempt_id, execution_id, phase, node_id, parent_id,
                  node_name FROM plan_nodes),
lab AS (SELECT *, replace(CASE WHEN length(node_name) > 80 THEN substr(node_name, 1, 77) || '...' ELSE node_name END,
                          '"', '\\"') AS label FROM n),
g AS (SELECT app_id, attempt_id, execution_id, phase,
             string_agg('n' || node_id || ' [label="' || label || '"];', chr(10) ORDER BY node_id) AS nodes,
             string_agg(CASE WHEN parent_id IS NOT NULL THEN 'n' || node_id || ' -> n' || parent_id || ';' END,
                        chr(10) ORDER BY parent_id, node_id) AS edges
      FROM lab GROUP BY ALL)
SELECT app_id, attempt_id, execution_id, phase,
       concat_ws(chr(10), 'digraph plan_' || execution_id || ' {', nodes, edges, '}') AS dot
FROM g
"""
