"""Training sequences of fixed length, packed by multiway differencing.

Every document becomes token ids.  Each full window of a long document is a
sequence of its own; what is left over is shared out to windows of near-equal
fill by the Karmarkar-Karp method: partial partitions are merged so that the
fullest windows of one meet the emptiest of the other.  If a window exceeds the
capacity, the number of windows rises by one and the merge starts again.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from runlens.llm.arrow_text import LOWER, chunks, groups, text_buffer, word_bounds, word_hashes
from runlens.sources.storage import materialize

#: The id that ends every document.
END = 1
#: Windows that are balanced against each other; more waste less but take longer.
WINDOWS = 128
#: Words whose ids a worker remembers, and parts of words; about 50 MB each.
REMEMBERED = 1_000_000
PARTS = 250_000


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary, at the byte's value.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


class PartIds(dict):
    """The ids of each stretch of a word that the vocabulary's pattern leaves whole, merged when first asked for."""

    def __init__(self, merge):
        super().__init__()
        self.merge, self.letters = merge, byte_letters()

    def __missing__(self, part: str) -> list[int]:
        letters = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.letters)
        ids = self[part] = [t.id for t in self.merge(letters)]
        return ids


class WordIds:
    """Token ids of texts, one word at a time.

    For a vocabulary of lower-cased words that are split by a pattern and then
    merged byte by byte.  Nothing is joined across white space, so a text's ids
    are those of its words in order, and each different word is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        setup = json.loads(self.tokenizer.to_str())
        self.parts = regex.compile(setup["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in setup["added_tokens"]]
        self.known = PartIds(self.tokenizer.model.tokenize)
        self.forget()

    def word(self, word: str) -> list[int]:
        """The ids of one word, as the whole tokenizer gives them."""
        if "<" in word and any(t in word for t in self.special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3")  # no final sigma
        word = word.lower()
        if word.isalpha():
            return self.known[word]
        return [i for p in self.parts(word) for i in self.known[p]]

    def forget(self) -> None:
        """Empty the table of known words: their hashes in order, and where each one's ids start and how many they are."""
        self.hashes, self.starts, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of a buffer, with ``END`` after them."""
        if b"<|" in data.tobytes():  # special tokens keep their case, so words are taken as they are
            texts = (data[a:b].tobytes() for a, b in zip(offsets, offsets[1:]))
            return [np.array([i for w in t.split() for i in self.word(w.decode())] + [END], np.uint32) for t in texts]
        if len(self.hashes) > REMEMBERED:
            self.forget()
        if len(self.known) > PARTS:
            self.known.clear()
        starts, ends = word_bounds(data, offsets)
        hashes, bounds = word_hashes(data, offsets, (starts, ends))
        names, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, names)
        new = np.ones(len(names), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != names[inside]
        if new.any():
            raw, known = LOWER[data].tobytes(), self.known
            words = b" ".join([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]).decode().split(" ")
            coded = [known[w] if w.isascii() and w.isalpha() else self.word(w) for w in words]
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            place = at[new]
            self.hashes = np.insert(self.hashes, place, names[new])
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, place, lengths)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum()))])
            at += np.cumsum(new) - new
        at = at[where]
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.ids[np.repeat(self.starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        return [np.append(flat[a:b], np.uint32(END)) for a, b in zip(ends[bounds[:-1]], ends[bounds[1:]])]


PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long", pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]))


def _cut(path: str, capacity: int, with_ids: bool):
    schema = PIECE[1].append(pa.field("ids", pa.list_(pa.int32()))) if with_ids else PIECE[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(path)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            docs = batch.column(0).to_pylist()
            for low, high in chunks(offsets):
                own = data[offsets[low]:offsets[high]]
                rows = []
                for doc, ids in zip(docs[low:high], words.encode(own, offsets[low:high + 1] - offsets[low])):
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        rows.append((doc, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids))
                                    + ((piece.astype(np.int32),) if with_ids else ()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def balance(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, by differencing of partial partitions."""
    if len(lengths) == 1 or windows == 1:
        return np.zeros(len(lengths), np.int64)
    merges = []
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[-1] = length
        heap.append((-length, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        both = x + y[::-1]
        order = np.argsort(both, kind="stable")
        both = both[order] - both[order[0]]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(both[-1]), len(lengths) + len(merges) - 1, both))
    place = {heap[0][1]: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        own = place.pop(len(lengths) + k)
        for child, slots in ((a, order), (b, windows - 1 - order)):
            place[child] = np.empty(windows, np.int64)
            place[child][slots] = own
    return np.array([place[i][-1] for i in range(len(lengths))])


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, in as few windows as differencing can keep within ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = balance(lengths, windows)
        over = np.bincount(window, lengths).max() - capacity
        if over <= 0:
            return window
        windows += 1 + int(over * windows // (4 * capacity))


def _pack(schema: pa.Schema, capacity: int):
    out = schema.remove(schema.get_field_index("pack")).append(pa.field("sequence_id", pa.int64())).append(
        pa.field("offset", pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "pack"):
            lengths = group["length"].to_numpy()
            window = fill_windows(lengths, capacity)
            order = np.argsort(window, kind="stable")
            ends = np.cumsum(lengths[order])
            first = np.searchsorted(window[order], np.arange(window.max() + 1))
            offset = ends - lengths[order]
            offset -= offset[first][window[order]]
            sequence = (group["pack"][0].as_py() * (1 << 20) + window[order]) * 2 + 1
            packed = group.take(pa.array(order)).drop_columns(["pack"])
            yield from (packed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
                        .cast(out).combine_chunks().to_batches())
    return run


def pack_sequences(documents: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents and their places in sequences of up to ``capacity`` ids.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not
    read.  ``tokenizer`` is the path of a vocabulary file that every executor
    can read and that splits texts at white space.  A null or empty text is
    the end id alone; null or repeated doc_ids are packed like any other row.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` if
    asked for.
    """
    columns = PIECE[0] + (", ids array<int>" if with_ids else "")
    pieces = materialize(documents.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(_cut(tokenizer, capacity, with_ids), columns), "pieces")
    rest = pieces.where(F.col("length") < capacity)
    packs = 1 + (rest.agg(F.sum("length")).first()[0] or 0) // (capacity * WINDOWS)
    rest = rest.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.rand(5)), F.lit(packs)))
    schema = PIECE[1].append(pa.field("ids", pa.list_(pa.int32()))) if with_ids else PIECE[1]
    packed = rest.repartition(int(min(1 + packs // 4, 20_000)), "pack").sortWithinPartitions("pack").mapInArrow(
        _pack(schema.append(pa.field("pack", pa.int64())), capacity), columns + ", sequence_id long, offset long")
    full = (pieces.where(F.col("length") == capacity)
            .withColumns({"sequence_id": F.monotonically_increasing_id() * 2, "offset": F.lit(0).cast("long")}))
    return full.union(packed)


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 ids; the vocabulary lies in ``TOKENIZER_DIR`` unless named."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
