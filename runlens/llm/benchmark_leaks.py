"""Benchmark passages in training texts, found despite small edits.

An item that occurs in a text with at most ``k`` character edits keeps at least
one of any ``k`` + 1 pieces whole (pigeonhole).  All pieces are looked up in one
pass over each text; only around a hit is the edit distance computed, by the
bit-parallel column method, which handles all rows of the table in one number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Characters of benchmark text that one pass over the documents looks for.
PASS_CHARS = 8_000_000
MATCH = "doc_id long, item_id long, distance int, start long, stop long"
SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32()),
                    ("start", pa.int64()), ("stop", pa.int64())])


def plain(text: str) -> str:
    """Lower case, and one space for every run of white space."""
    return " ".join(text.lower().split())


class Item:
    """One benchmark text, ready for edit-distance searches."""

    def __init__(self, item_id: int, text: str, budget: int):
        self.item_id, self.size, self.budget = item_id, len(text), budget
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def best(self, text: str) -> tuple[int, int]:
        """The least distance to any stretch of ``text``, and where the first such stretch ends."""
        ones, last = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, score = ones, 0, self.size
        least, end = score, 0
        for i, c in enumerate(text):
            match = self.masks.get(c, 0)
            diagonal = (((match & up) + up) ^ up) | match | down
            grow, shrink = down | ~(diagonal | up) & ones, up & diagonal
            if grow & last:
                score += 1
            elif shrink & last:
                score -= 1
            grow, shrink = grow << 1 & ones, shrink << 1 & ones
            up, down = shrink | ~(diagonal | grow) & ones, grow & diagonal
            if score < least:
                least, end = score, i + 1
        return least, end


def _search(items: list[tuple[int, str]], edits: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = [], {}
        for item_id, text in items:
            budget = int(edits * len(text))
            known.append(Item(item_id, text, budget))
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(known) - 1, a))
        automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, done, best = plain(text or ""), set(), {}
                for end, (size, places) in automaton.iter(text):
                    for number, offset in places:
                        item, start = known[number], end + 1 - size - offset
                        if (not -item.budget <= start <= len(text) - item.size + item.budget  # too much would be missing
                                or (number, start) in done or best.get(number, (1,))[0] == 0):
                            continue
                        low = max(0, start - item.budget)
                        distance, stop = item.best(text[low:start + item.size + item.budget])
                        done.add((number, start))
                        if distance <= item.budget and distance < best.get(number, (item.size,))[0]:
                            best[number] = (distance, max(0, low + stop - item.size), low + stop)
                rows += [(doc_id, known[n].item_id, *found) for n, found in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)
    return run


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    held, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        text = plain(text or "")
        if re.search(r"\w", text):
            held.append((item_id, text))
            size += len(text)
        if size >= PASS_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_leaks(documents: DataFrame, benchmark: DataFrame, edits: float = 0.06) -> DataFrame:
    """Each document and benchmark item that occurs in it, at its closest occurrence.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs
    ``item_id`` (long) and ``text``; other columns are not read.  Case and runs
    of white space do not count.  An item may differ by ``edits`` times its
    length in character insertions, deletions and replacements.

    Returns ``doc_id``, ``item_id``, ``distance`` and the place ``start`` to
    ``stop`` in the text with single spaces (``start`` to within ``distance``).
    Null and empty texts match nothing; repeated rows are searched like others.
    A benchmark above ``PASS_CHARS`` takes more than one pass.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for items in _passes(benchmark):
        part = texts.mapInArrow(_search(items, edits), MATCH)
        found = part if found is None else found.union(part)
    return found if found is not None else texts.sparkSession.createDataFrame([], MATCH)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items that occur in documents, with up to 6 % of their characters edited."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
