"""Which log lines count as events; the lines are made up for the test."""

from __future__ import annotations

from runlens.sources.eventlogs import parse_lines

LINES = {'{"Event":"A"}': "A", '{"P":{"Event":5},"Event":"X"}': "X", ' {"Event":"A","x":1} ': "A",
         '{"Event":"A"}{"Event":"B"}': None, '{"Event":"A"},{"Event":"B"}': None, '{"Event":"A","x":1} }': None,
         '{"Event":5}': None, '{"Event":null}': None, '{"x":1}': None, '{"Event":"A"': None, "junk": None, "": None, "[]": None,
         '{"Event":"A"}] xyz': None, '{"Event":"A"},{"Event":1}] {}': None, "{'Event':'A'}": None, '{"Event":"A","x":NaN}': None, '{"Event":"A","x":[1': None,
         '{"Event":"A"},': None, '{"Event":"A","x":-Infinity}': None, '{"x":{"y":[{"z":"]}"}]},"Event":"A"}': "A", '{"Event":"\\u0041"}': "A", '5': None}


def test_a_line_is_one_object_with_a_text_event(spark):
    table = spark.createDataFrame([(line,) for line in [*LINES, None]], "line string")
    found = {r.line: (r.event, r.malformed) for r in parse_lines(table).collect()}
    assert found == {line: (event, event is None) for line, event in [*LINES.items(), (None, None)]}
