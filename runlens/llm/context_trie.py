"""Log probability of texts under a byte model: prediction by partial matching.

The model counts which byte follows each context of up to five bytes.  A byte that
was never seen after the longest known context is reached by an escape to the next
shorter one, which leaves out the bytes already ruled out.  An escape is as likely
as there are different bytes in the context.  Shorter contexts count in how many
longer ones a byte was new.

A text counts as its lower-cased words, each with one space, and an end byte.

The trie is held as a table with one row per context and next byte.  All rows that
share the last two bytes of their context form one subtree, which is worked out in
one task; then every block of texts receives just the rows that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from runlens.llm.arrow_text import LOWER, chunks, distinct, groups, text_buffer, word_hashes
from runlens.sources.storage import materialize

#: Bytes of context, the byte that ends a text, and bytes of text in a block.
ORDER = 5
END = 10
BLOCK_BYTES = 12_000_000
#: Constant added to every word count, and the hash that stands for a text's end among words.
SMOOTHING = 0.1
END_WORD = 1


def byte_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and next byte of every symbol, packed into a number, and each text's offset."""
    raw, ends = LOWER[data].tobytes(), (offsets - offsets[0]).tolist()
    texts = [b" ".join(raw[a:b].split()) for a, b in zip(ends, ends[1:])]
    flat = np.frombuffer(b"".join([b"\n" * ORDER + t + b" \n" if t else b"\n" * (ORDER + 1) for t in texts]), np.uint8)
    sizes = np.array([len(t) + 2 if t else 1 for t in texts], np.int64)
    codes = flat.astype(np.uint64)
    for k in range(1, ORDER + 1):
        codes[k:] |= flat[:-k].astype(np.uint64) << np.uint64(8 * k)
    real = np.ones(len(flat), bool)
    begin = np.cumsum(sizes + ORDER) - sizes
    for k in range(1, ORDER + 1):
        real[begin - k] = False
    return codes[real], np.concatenate([[0], np.cumsum(sizes)])


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's offset."""
    words, bounds = word_hashes(data, offsets)
    return np.insert(words, bounds[1:], np.uint64(END_WORD)), bounds + np.arange(len(bounds))


def counted(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, and how often each occurs, or the sum of its weights."""
    if weights is not None:
        order = np.argsort(codes)
        codes, weights = codes[order], weights[order]
    else:
        codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate([codes[:1] == codes[:1], codes[1:] != codes[:-1]]))
    if weights is None:
        return codes[first], np.diff(np.append(first, len(codes)))
    return codes[first], np.add.reduceat(weights, first) if len(first) else weights


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, code, count in training texts) of byte codes (0) and words (1)."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(0))
        trained = batch.column(1).to_numpy(zero_copy_only=False)
        held: tuple[list, list] = ([], [])
        for low, high in chunks(offsets):
            own, raw = offsets[low:high + 1], data[offsets[low]:offsets[high]]
            for kind, (codes, bounds) in enumerate((byte_codes(raw, own), tokens(raw, own))):
                use = np.repeat(trained[low:high], np.diff(bounds))
                held[kind].append(counted(codes[use]))
                rest = distinct(codes[~use])
                held[kind].append((rest, np.zeros(len(rest), np.int64)))
        for kind, parts in enumerate(held):
            if parts:
                names, counts = counted(*(np.concatenate(p) for p in zip(*parts)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), kind)), pa.array(names.view(np.int64)), pa.array(counts)],
                                                 names=["kind", "code", "n"])


class Lookup:
    """Values of distinct 64-bit keys, for many keys at a time.

    A few hash tables of places in the given arrays, each for what found no place in the last.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values, self.tables = keys, values, []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            seed = 2 * len(self.tables) * 0x5851F42D4C957F2D
            shift, factor = np.uint64(63 - (2 * len(left)).bit_length()), np.uint64(0x9E3779B97F4A7C15 + seed & (1 << 64) - 1)
            slots = np.full(1 << (64 - int(shift)), -1, np.int32)
            place = keys[left] * factor >> shift
            slots[place] = left
            left = left[slots[place] != left]
            self.tables.append((shift, factor, slots))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        for shift, factor, slots in self.tables:
            asked = keys[left]
            at = slots[asked * factor >> shift]  # an empty slot's -1 stands for the last key, which does no harm
            hit = self.keys[at] == asked
            out[left[hit]] = self.values[at[hit]]
            left = left[~hit]
            if not len(left):
                break
        return out


def _sums(keys: np.ndarray, values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each of ``at``, the sum of ``values`` whose key it equals."""
    names, where = np.unique(keys, return_inverse=True)
    if not len(names):
        return np.zeros(len(at))
    place = np.minimum(np.searchsorted(names, at), len(names) - 1)
    return np.where(names[place] == at, np.bincount(where, values)[place], 0)


def subtree_probabilities(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each code's last byte after its context.

    ``codes`` are all codes with the same last two context bytes, with their
    ``counts`` in training texts; ``pairs[a, b]`` tells in how many contexts of
    two bytes that end in ``a`` the byte ``b`` was seen.
    """
    probability, open_ = np.ones(len(codes)), np.ones(len(codes), bool)
    known = np.zeros(len(codes), bool)
    byte = (codes & np.uint64(255)).astype(np.int64)
    last = ((codes >> np.uint64(8)) & np.uint64(255)).astype(np.int64)
    seen, n = codes[counts > 0], counts[counts > 0].astype(float)
    longer: tuple[np.ndarray, ...] | None = None  # keys (context, byte) of the next longer order
    single = (pairs > 0).sum(axis=0).astype(float)
    for k in range(ORDER, -2, -1):
        if k >= 2:
            if k < ORDER:  # how many longer contexts the byte was seen in
                seen, n = np.unique(seen & np.uint64((1 << (8 * k + 8)) - 1), return_counts=True)
                n = n.astype(float)
            keys, values = seen, n
            context = codes & np.uint64((1 << (8 * k + 8)) - 1)
        elif k == 1:
            own = np.unique(last)
            a, b = np.nonzero(pairs[own])
            keys, values = (own[a] << 8 | b).astype(np.uint64), pairs[own][a, b].astype(float)
            context = codes & np.uint64(0xFFFF)
        elif k == 0:
            keys = np.flatnonzero(single).astype(np.uint64)
            values = single[single > 0]
            context = codes & np.uint64(0xFF)
        else:
            keys, values, context = np.arange(256, dtype=np.uint64), np.ones(256), byte.astype(np.uint64)
        above = context >> np.uint64(8) if k >= 0 else np.zeros(len(codes), np.uint64)
        key_above = keys >> np.uint64(8) if k >= 0 else np.zeros(len(keys), np.uint64)
        hit = _sums(keys, values, context)
        total, kinds = _sums(key_above, values, above), _sums(key_above, np.ones(len(keys)), above)
        if longer is not None:  # leave out the bytes that the longer context has
            old_keys, old_above = longer
            mask = np.uint64((1 << (8 * k + 8)) - 1) if k >= 0 else np.uint64(255)
            gone = _sums(old_above, _sums(keys, values, old_keys & mask), longer_above)
            total, kinds = total - gone, kinds - _sums(old_above, np.ones(len(old_keys)), longer_above)
        known |= kinds > 0
        sure = (hit > 0) & open_
        escape = kinds if k >= 0 else np.zeros(len(codes))
        room = np.maximum(total + escape, 1e-300)
        probability[sure] *= (hit / room)[sure]
        missed = open_ & ~sure & (total > 0)
        probability[missed] *= (escape / room)[missed]
        open_ &= ~sure
        longer, longer_above = (keys, key_above), above
    return np.log10(probability)


def _subtrees(pairs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "subtree"):
            codes = group["code"].to_numpy()
            found = subtree_probabilities(codes.view(np.uint64), group["n"].to_numpy(), pairs)
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(codes), np.int64)), pa.array(codes), pa.array(found)],
                                             names=["kind", "code", "value"])
    return run


def _needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct codes of each block, in runs of whole texts."""
    for block in groups(batches, "block"):
        data, offsets = text_buffer(block["text"].combine_chunks())
        for kind, function in enumerate((byte_codes, tokens)):
            names = distinct(np.concatenate([distinct(function(data[offsets[low]:offsets[high]], offsets[low:high + 1])[0])
                                             for low, high in chunks(offsets)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), block["block"][0].as_py())), pa.array(np.full(len(names), kind)),
                                              pa.array(names.view(np.int64))], names=["block", "kind", "code"])


def _score(total: int, words: int):
    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return texts.select([]).from_pydict({c: [] for c in SCORES.names}, schema=SCORES)
        model = []
        for kind in (0, 1):
            own = table.select(["code", "value"]).filter(pc.equal(table["kind"], kind))
            model.append(Lookup(own["code"].to_numpy().view(np.uint64), own["value"].to_numpy()))
        data, offsets = text_buffer(texts["text"].combine_chunks())
        parts = []
        for low, high in chunks(offsets):
            raw, own = data[offsets[low]:offsets[high]], offsets[low:high + 1]
            codes, bounds = byte_codes(raw, own)
            score = np.add.reduceat(model[0](codes), bounds[:-1])
            codes, bounds = tokens(raw, own)
            count = model[1](codes)
            base = np.log10((count + SMOOTHING) / (total + SMOOTHING * (words + 1)))
            parts.append((np.diff(bounds), np.add.reduceat((count > 0).astype(np.int64), bounds[:-1]),
                          np.add.reduceat(base, bounds[:-1]), score))
        n_tokens, n_known, base, score = (np.concatenate(p) for p in zip(*parts))
        return pa.Table.from_arrays([texts["row"].combine_chunks(), pa.array(n_tokens), pa.array(n_known),
                                     pa.array(np.full(len(score), total)), pa.array(base), pa.array(score)], schema=SCORES)
    return run


SCORES = pa.schema([("row", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                    ("base_score", pa.float64()), ("score", pa.float64())])


def score_texts(texts: DataFrame, trained: Column, row: Column) -> DataFrame:
    """log10 probability of each ``text`` under a model of the rows where ``trained`` holds.

    Returns ``row`` (a long that the caller tells rows by; it may repeat),
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training texts),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score``
    (the byte model).  A null text is empty: its end alone is scored.
    """
    texts = texts.select(row.cast("long").alias("row"), F.coalesce("text", F.lit("")).alias("text"), trained.alias("trained"))
    counts = materialize(texts.select("text", "trained").mapInArrow(_count, "kind long, code long, n long")
                         .groupBy("kind", "code").agg(F.sum("n").alias("n")), "trie")
    total, words = counts.where("kind = 1 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = np.zeros((256, 256), np.int64)  # at most 65,536 numbers
    seen = counts.where("kind = 0 and n > 0").select((F.col("code").bitwiseAND(0xFFFFFF)).alias("code")).distinct()
    for code, n in seen.groupBy(F.col("code").bitwiseAND(0xFFFF)).count().collect():
        pairs[code >> 8, code & 255] = n
    subtrees = (counts.where("kind = 0").withColumn("subtree", F.shiftright("code", 8).bitwiseAND(0xFFFF))
                .repartition("subtree").sortWithinPartitions("subtree").select("subtree", "code", "n")
                .mapInArrow(_subtrees(pairs), "kind long, code long, value double"))
    values = subtrees.union(counts.where("kind = 1").select("kind", "code", F.col("n").cast("double")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    dealt = texts.select("row", "text", F.pmod(F.xxhash64("row", F.octet_length("text")), F.lit(blocks)).alias("block")).repartition(blocks, "block")
    needed = (dealt.sortWithinPartitions("block").mapInArrow(_needed, "block long, kind long, code long")
              .join(values, ["kind", "code"]).select("block", "kind", "code", "value").repartition(blocks, "block"))
    return dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        _score(int(total), int(words)),
        "row long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under a model of nine tenths of them, chosen by a checksum of their id."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    scores = score_texts(documents, ~held_out, F.col("doc_id")).withColumnRenamed("row", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
