"""Vectorised word hashing and grouping for Arrow batches inside Spark tasks.

A word is a run of bytes other than space and 0x09-0x0D; A-Z are lower-cased.
All functions work on the UTF-8 buffer of a whole column at once, in chunks of
whole texts, so a batch costs a few array passes and no per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed together up to this many bytes (a longer text is a chunk of its own).
CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold up to ``limit`` bytes together."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end position of every word; no word crosses two texts."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = starts.copy()
    np.logical_and(inside[:-1], ~inside[1:], out=ends)
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    starts[cut] = ends[cut] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray, bounds: tuple[np.ndarray, np.ndarray] | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each text's offset in that array."""
    offsets = offsets - offsets[0]
    starts, ends = bounds or word_bounds(data, offsets)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[data]] * _powers_of(_BASE, len(data)), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every position that has so many."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)[:len(data) + 1 - length])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and each text's offset.

    A text of fewer words (but at least one) has its whole sequence as one run.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        runs = mix(runs + words[k:len(words) - width + 1 + k] + np.uint64(k + 1)) if len(runs) else runs
    row = np.repeat(np.arange(len(counts)), sizes)
    first = bounds[:-1][row] + np.arange(len(row)) - offsets[:-1][row]
    whole = counts[row] >= width
    out = np.empty(len(row), dtype=np.uint64)
    out[whole] = runs[first[whole]]
    for i in np.flatnonzero(~whole):
        one = np.zeros(1, np.uint64)
        for w in words[first[i]:first[i] + counts[row[i]]]:
            one = mix(one * np.uint64(3) + w + np.uint64(977 * counts[row[i]]))
        out[i] = one[0]
    return out, offsets


def text_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    data, offsets = text_buffer(column)
    for lo, hi in chunks(offsets):
        own = offsets[lo:hi + 1]
        hashes, bounds = shingle_hashes(*word_hashes(data[own[0]:own[-1]], own), width)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield distinct(hashes[a:b])


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Whole groups from batches whose rows are sorted by integer ``keys`` without nulls."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:]):
            key = tuple(values[:, a].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
