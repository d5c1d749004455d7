"""Chat turns recovered from plain transcripts by a hidden Markov model.

A line is seen as one of a few kinds: it opens with a marker that names a role,
with some other speaker's marker, it is blank, a question, or plain.  The hidden
state is the role that speaks and whether the line opens its turn.  The likeliest
sequence of states (Viterbi) gives the turns.  Its chances are counted in labelled
transcripts, or set by hand where there are none.

A long transcript is decoded in blocks: the best path through a block from any
state to any other is a small table; these tables give the state at each border,
and then every block is decoded on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from runlens.llm.arrow_text import groups
from runlens.sources.storage import materialize

ROLES = ("system", "user", "assistant")
#: What speakers are called at the start of a line, by role.
NAMES = (("system", "instructions", "context"), ("user", "human", "question", "customer", "q", "me"),
         ("assistant", "ai", "bot", "answer", "agent", "model", "a"))
MARKER = re.compile(r"^\s*(?:<\|(\w+)\|>|\[(\w+)\]|#+\s*(\w+)\s*:?\s*$|\**(\w[\w ]{0,24}?)\**\s*[:>]\**(?=\s|$))\s*", re.I)
ROLE_OF = {name: role for role, names in enumerate(NAMES) for name in names}
OTHER, BLANK, QUESTION, PLAIN = 3, 4, 5, 6

KINDS, STATES = 7, 6
_LOW = 1e-4
#: Chance of each kind of line, where a role's turn opens (its own marker first) and where it goes on.
OPENS = {"own": .8, "wrong": _LOW, OTHER: .05, BLANK: _LOW, QUESTION: .04, PLAIN: .06}
GOES_ON = {"own": _LOW, "wrong": _LOW, OTHER: .03, BLANK: .12, QUESTION: .07, PLAIN: .78}
#: Chance that a turn of one role (row) is followed by one of another; a turn goes on with .7.
NEXT = np.array([[.02, .9, .08], [.01, .07, .92], [.01, .92, .07]])
FIRST = np.array([.35, .6, .05])


class Chances:
    """log chances of the first state, and of moving from state to state while seeing each kind of line.

    A state is 2 * role + (the line goes on with a turn).  ``seen[state, kind]``
    and ``moves[old, new]`` need not add up to one; ``first`` is the state before
    the first line.
    """

    def __init__(self, first: np.ndarray, moves: np.ndarray, seen: np.ndarray):
        self.first = np.log(first / first.sum())
        moves, seen = moves / moves.sum(axis=1, keepdims=True), seen / seen.sum(axis=1, keepdims=True)
        self.steps = np.log(moves)[None] + np.log(seen).T[:, None, :]


def hand_set() -> Chances:
    """Chances for transcripts of which no labelled ones exist."""
    moves, seen = np.full((STATES, STATES), 1e-12), np.empty((STATES, KINDS))
    for role in range(3):
        moves[:, 2 * role] = .3 * np.repeat(NEXT[:, role], 2)
        moves[2 * role:2 * role + 2, 2 * role + 1] = .7
        for on, table in enumerate((OPENS, GOES_ON)):
            seen[2 * role + on] = [table["own" if kind == role else "wrong"] if kind < OTHER else table[kind] for kind in range(KINDS)]
    return Chances(np.repeat(FIRST, 2), moves, seen)


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state and kind of labelled lines."""
    for batch in batches:
        kinds = pa.array([read_line(line)[0] for line in batch["line"].to_pylist()], pa.int32())
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["line_no"], batch["state"], kinds], names=["conv_id", "line_no", "state", "kind"])


def fit_chances(labelled: DataFrame) -> Chances:
    """Chances counted in lines whose ``role`` and ``opens`` (whether the line opens its turn) are known.

    ``labelled`` needs ``conv_id``, ``line_no`` and ``line`` beside them.  Lines
    without a known role are left out.  Only counts reach the driver, at most
    one for each pair of states or of state and kind.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    rows = labelled.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("line_no").cast("long").alias("line_no"),
                           F.coalesce("line", F.lit("")).alias("line"), (2 * role + F.when(F.col("opens"), 0).otherwise(1)).cast("int").alias("state"))
    rows = materialize(rows.where("state >= 0").mapInArrow(_label, "conv_id long, line_no long, state int, kind int"), "labelled-lines")
    before = F.coalesce(F.lag("state").over(Window.partitionBy("conv_id").orderBy("line_no")), F.lit(-1))
    moves, seen, first = np.full((STATES, STATES), 1e-3), np.full((STATES, KINDS), .1), np.full(STATES, 1e-3)
    for old, new, n in rows.withColumn("old", before).groupBy("old", "state").count().collect():
        if old >= 0:
            moves[old, new] += n
        else:  # as if a turn had ended after which this one is usual
            first[new] += n
    for state, kind, n in rows.groupBy("state", "kind").count().collect():
        seen[state, kind] += n
    opened = Chances(first, moves, seen)
    # the state before the first line: each weighted by how well it leads to the first states that occur
    opened.first = np.log((moves / moves.sum(axis=1, keepdims=True)) @ (first / first.sum()))
    return opened


def read_line(line: str) -> tuple[int, str]:
    """The kind of a line, and the line without a marker that names a role."""
    found = MARKER.match(line)
    if found:
        name = next(g for g in found.groups() if g).lower()
        if name in ROLE_OF:
            return ROLE_OF[name], line[found.end():]
        return OTHER, line
    return (BLANK if not line.strip() else QUESTION if line.rstrip().endswith("?") else PLAIN), line


def _tables(steps: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best log chance from each state before a block to each state at its end."""
    for block in groups(batches, "conv", "block"):
        table = np.where(np.eye(STATES, dtype=bool), 0.0, -np.inf)
        for line in block["line"].to_pylist():
            table = (table[:, :, None] + steps[read_line(line)[0]][None]).max(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([block[c][0].as_py()]) for c in ("conv", "block")]
                                         + [pa.array([table.ravel()], pa.list_(pa.float64()))], names=["conv", "block", "best"])


def _borders(first: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before and at the end of each block on the likeliest path."""
    for chat in groups(batches, "conv"):
        tables = [np.array(t).reshape(STATES, STATES) for t in chat["best"].to_pylist()]
        reached, back = first, []
        for table in tables:
            scores = reached[:, None] + table
            back.append(scores.argmax(axis=0))
            reached = scores.max(axis=0)
        states = [int(reached.argmax())]
        for pointers in reversed(back):
            states.append(int(pointers[states[-1]]))
        states.reverse()
        yield pa.RecordBatch.from_arrays([chat["conv"].combine_chunks(), chat["block"].combine_chunks(),
                                          pa.array(states[:-1]), pa.array(states[1:])], names=["conv", "block", "enter", "leave"])


def _decode(steps: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of lines of one turn; a run at the start of a block may continue an earlier turn."""
    schema = pa.schema([("conv", pa.int64()), ("block", pa.int64()), ("line_no", pa.int64()), ("opens", pa.bool_()),
                        ("role", pa.string()), ("text", pa.string())])
    for block in groups(batches, "conv", "block"):
        lines = [read_line(line) for line in block["line"].to_pylist()]
        reached, back = np.full(STATES, -np.inf), []
        reached[block["enter"][0].as_py()] = 0
        for kind, _ in lines:
            scores = reached[:, None] + steps[kind]
            back.append(scores.argmax(axis=0))
            reached = scores.max(axis=0)
        states = [block["leave"][0].as_py()]
        for pointers in back[:0:-1]:
            states.append(int(pointers[states[-1]]))
        states.reverse()
        conv, number, places, rows = block["conv"][0].as_py(), block["block"][0].as_py(), block["line_no"].to_pylist(), []
        for state, (_, text), place in zip(states, lines, places):
            if rows and state % 2:
                rows[-1][5].append(text)
            else:
                rows.append([conv, number, place, state % 2 == 0, ROLES[state // 2], [text]])
        for row in rows:
            row[5] = "\n".join(row[5])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def recover_turns(lines: DataFrame, block: int = 4096, chances: Chances | None = None) -> DataFrame:
    """The turns of transcripts given as lines, in canonical form.

    ``lines`` needs ``conv_id`` (long), ``line_no`` (long, rising within a
    transcript; gaps are fine) and ``line``; other columns are not read.  A block
    spans ``block`` line numbers; ``chances`` come from :func:`fit_chances`.  Returns ``conv_id``, ``line_no`` (of the
    turn's first line), ``role``, ``text`` (without the marker and outer white
    space) and ``rendered``, the turn between role and end marks.  Null lines are blank
    ones; lines without ``conv_id`` form one transcript; blank transcripts have a
    turn with an empty text.
    """
    chances = chances or hand_set()
    key = F.coalesce(F.col("conv_id").cast("long"), F.lit(-(1 << 63)))
    place = F.coalesce(F.col("line_no").cast("long"), F.lit(0))
    numbered = lines.select(key.alias("conv"), F.floor(place / block).alias("block"), place.alias("line_no"),
                            F.coalesce("line", F.lit("")).alias("line"))
    ordered = ["conv", "block", "line_no", "line"]
    best = (numbered.repartition("conv", "block").sortWithinPartitions(*ordered)
            .mapInArrow(partial(_tables, chances.steps), "conv long, block long, best array<double>"))
    borders = (best.repartition("conv").sortWithinPartitions("conv", "block")
               .mapInArrow(partial(_borders, chances.first), "conv long, block long, enter long, leave long"))
    runs = materialize(numbered.join(borders, ["conv", "block"]).repartition("conv", "block").sortWithinPartitions(*ordered)
                       .mapInArrow(partial(_decode, chances.steps), "conv long, block long, line_no long, opens boolean, role string, text string"), "chat-runs")
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = (runs.groupBy("conv", "block").agg(F.max(F.when(F.col("opens"), F.col("line_no"))).alias("last"))
              .select("conv", "block", F.last("last", ignorenulls=True).over(earlier).alias("before")))
    text = F.trim(F.regexp_replace(F.concat_ws("\n", F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                                                               lambda r: r["text"])), r"^\s+|\s+$", ""))
    return (runs.join(opened, ["conv", "block"])
            .withColumn("turn", F.when(F.col("opens"), F.col("line_no")).otherwise(F.coalesce("before", "line_no")))
            .groupBy("conv", "turn", "role").agg(text.alias("text"))
            .select(F.nullif("conv", F.lit(-(1 << 63))).alias("conv_id"), F.col("turn").alias("line_no"), "role", "text",
                    F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>")).alias("rendered")))
