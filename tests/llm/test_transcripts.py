"""Turns of small transcripts, made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from runlens.llm.transcripts import fit_chances, recover_turns

CHAT = """System: Be brief.
User: What is a shard?
I read about it.

Assistant: A part of a table.
It has: two things

- one
Human: Is it big?
AI: No.
"""


def test_turns_do_not_depend_on_blocks(spark):
    rows = [(c, i * 10, line, "x") for c in (1, 2, None) for i, line in enumerate(CHAT.split("\n"))]
    table = spark.createDataFrame(rows, "conv_id long, line_no long, line string, role string")
    expected = [(0, "system", "Be brief."), (10, "user", "What is a shard?\nI read about it."),
                (40, "assistant", "A part of a table.\nIt has: two things\n\n- one"), (80, "user", "Is it big?"), (90, "assistant", "No.")]
    for block in (4096, 30, 10):
        found = recover_turns(table, block).collect()
        for conv in (1, 2, None):
            assert sorted((r.line_no, r.role, r.text) for r in found if r.conv_id == conv) == expected, block
    assert found[0].rendered == f"<|{found[0].role}|>\n{found[0].text}\n<|end|>"


def test_fitted_to_labelled_transcripts(spark):
    """A quarter of the turns has no marker: fitted to other transcripts, the model finds far more of them."""
    rng = random.Random(6)
    rows = []
    for conv in range(400):
        for turn in range(rng.randrange(2, 9)):
            role = ("user", "assistant")[turn % 2]
            mark = f"{role.title()}: " if rng.random() < .75 else ""
            rows += [(conv, 10 * turn + k, (mark if not k else "") + f"made up words {conv} {turn}", role, not k) for k in range(1 if turn % 2 == 0 else 3)]
    lines = spark.createDataFrame(rows, "conv_id long, line_no long, line string, role string, opens boolean")
    opened = [(c, n, role, line.startswith("made")) for c, n, line, role, opens in rows if opens and c >= 100]
    shares = []
    for chances in (None, fit_chances(lines.where("conv_id < 100"))):
        found = {(r.conv_id, r.line_no, r.role) for r in recover_turns(lines.drop("role", "opens"), chances=chances).collect()}
        shares.append([np.mean([(c, n, role) in found for c, n, role, plain in opened if plain == unmarked]) for unmarked in (False, True)])
    (marked, _), (marked_fitted, _) = shares
    assert marked == 1 and marked_fitted > .98
    assert shares[1][1] > .6 > 2 * shares[0][1], shares


def test_no_labelled_lines(spark):
    none = spark.createDataFrame([(1, 1, "x", None, True)], "conv_id long, line_no long, line string, role string, opens boolean")
    assert np.isfinite(fit_chances(none).steps).all()


def test_unmarked_turns_alternate_and_odd_rows(spark):
    rows = [(1, 0, "user: hi"), (1, 1, None), (1, 2, "assistant: hello"), (2, None, None), (3, 1, "plain words only")]
    found = {(r.conv_id, r.role, r.text) for r in recover_turns(spark.createDataFrame(rows, "conv_id long, line_no long, line string")).collect()}
    assert {(1, "user", "hi"), (1, "assistant", "hello")} <= found and {c for c, _, _ in found} == {1, 2, 3}
    assert recover_turns(spark.createDataFrame([], "conv_id long, line_no long, line string")).count() == 0
