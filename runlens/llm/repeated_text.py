"""Passages that occur more than once, anywhere in all texts, by bucket refinement.

A string of ``length`` bytes is repeated if the same bytes also start elsewhere,
in another text or the same one.  A suffix array over all texts would find these
strings as neighbours; here only the suffixes that can have a neighbour are sorted.

1. In every string of ``length`` bytes one ``GRAM``-byte gram is the anchor: the one
   with the smallest hash, so equal strings have equal anchors at equal offsets.
   Anchors' hashes are the initial buckets; a bucket with one entry is settled.
2. From the other buckets, each text sends the bytes around its anchors once.
3. Within a bucket, suffixes get identifiers for their first 8 bytes, which are
   refined by the identifiers at later offsets: those for 8 bytes, 8 bytes on, give
   16, those give 32, and so on up to ``length``.  Suffixes that still share an
   identifier are repeated strings.

Equal texts are counted first, and one of them stands for all.  In a bucket with very
many entries every string is counted by a hash of all its bytes instead, with partial
sums, so no task holds what all the texts with a common passage have around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from runlens.llm.arrow_text import chunks, groups, mix, run_hashes, text_buffer
from runlens.sources.storage import materialize

GRAM = 40
#: Entries above which the strings of a bucket are counted by hash, and bytes that are refined together.
COMMON_ENTRIES = 20_000
REFINE_BYTES = 4_000_000


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each text's anchors: text number, hash, first and last start of the strings that have it, and position."""
    none = tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.int64))
    starts = len(data) - length + 1
    if starts <= 0:
        return none
    grams = run_hashes(data, GRAM)
    # the position in the low bits makes the leftmost of equal grams the smallest
    bits = np.uint64(max(20, len(data).bit_length()))
    low = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:len(low) - width], low[width:])
        width *= 2
    low = np.minimum(low[:starts], low[span - width:span - width + starts])
    at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(starts), "right") - 1
    valid = np.arange(starts) + length <= offsets[1:][np.minimum(text, len(offsets) - 2)]
    new = valid.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return none
    ends = valid.copy()
    ends[:-1] &= new[1:] | ~valid[1:]
    last = np.flatnonzero(ends)
    return text[first], grams[at[first]], first, last, at[first]


def _list_grams(length: int):
    schema = pa.schema([("text_id", pa.int64()), ("doc_id", pa.int64()), ("grams", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for low, high in chunks(offsets):
                own = offsets[low:high + 1] - offsets[low]
                text, grams, *_ = anchors(data[offsets[low]:offsets[high]], own, length)
                order = np.lexsort((grams, text))
                text, grams = text[order], grams[order]
                keep = np.ones(len(text), bool)  # a gram that is repeated in a text counts twice there
                keep[2:] = (text[2:] != text[:-2]) | (grams[2:] != grams[:-2])
                text, grams = text[keep], grams[keep]
                ends = np.searchsorted(text, np.arange(high - low + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low), lists], schema=schema)
    return run


def _anchors_in(batch: pa.RecordBatch, i: int, own: np.ndarray, length: int, common: bool) -> tuple[np.ndarray, ...]:
    """Hash, first and last start, and position of a text's anchors in those of its shared buckets that are common, or not."""
    wanted = np.array(batch.column(2)[i].values, np.int64)
    wanted = np.sort(wanted[np.array(batch.column(3)[i].values.to_pylist(), bool) == common])
    _, grams, first, last, at = anchors(own, np.array([0, len(own)]), length)
    grams = grams.view(np.int64)
    inside = np.isin(grams, wanted)
    return grams[inside], first[inside], last[inside], at[inside]


def _common_strings(length: int):
    """A hash of every string whose anchor is in a common bucket."""
    schema = pa.schema([("gram", pa.int64()), ("string", pa.int64()), ("text_id", pa.int64()), ("start", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for i, text_id in enumerate(batch.column(0).to_pylist()):
                own = data[offsets[i]:offsets[i + 1]]
                grams, first, last, _ = _anchors_in(batch, i, own, length, common=True)
                if len(grams):
                    counts = last - first + 1
                    start = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(grams, counts)), pa.array(run_hashes(own, length)[start].view(np.int64)),
                         pa.array(np.full(len(start), text_id)), pa.array(start)], schema=schema)
    return run


def _surroundings(length: int):
    """The bytes around each anchor in a shared bucket that is not common; equal ones within a text are sent once."""
    schema = pa.schema([("gram", pa.int64()), ("slice", pa.int64()), ("text_id", pa.int64()), ("start", pa.int64()),
                        ("doubled", pa.bool_()), ("around", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for i, text_id in enumerate(batch.column(0).to_pylist()):
                own = data[offsets[i]:offsets[i + 1]]
                raw = own.tobytes()
                grams, first, last, at = _anchors_in(batch, i, own, length, common=False)
                rows, seen = [], {}
                for gram, a, b, place in zip(grams.tolist(), first.tolist(), last.tolist(), at.tolist()):
                    around = raw[a:b + length]
                    key = (around, place - a)
                    if key in seen:
                        rows[seen[key]][4] = True
                        rows.append([0, -1, text_id, a, True, around])
                    else:
                        seen[key] = len(rows)
                        rows.append([gram, 0, text_id, a, False, around])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """An identifier of the ``length`` bytes from each position, refined from shorter ones at later offsets."""
    ids, width = data.astype(np.uint64), 1
    while width < 8:
        ids = (ids[:len(ids) - width] << np.uint64(8 * width)) | ids[width:]
        width *= 2
    while width < length:
        step = min(width, length - width)
        ids = mix(ids[:len(ids) - step] * np.uint64(3) + mix(ids[step:] + np.uint64(width + step)))
        width += step
    return ids


def _repeated_spans(length: int):
    schema = pa.schema([("text_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])

    def spans(held: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(held)
        data, offsets = text_buffer(rows["around"].combine_chunks().cast(pa.binary()))
        data = data[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) - length + 1)
        counts = np.diff(offsets) - length + 1
        inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = refine(data, length)[offsets[:-1][row] + inside]
        order = np.argsort(ids)
        same = ids[order][1:] == ids[order][:-1]
        repeated = np.zeros(len(ids), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated |= rows["doubled"].to_numpy()[row]
        edge = np.ones(len(ids), bool)
        edge[1:] = (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(ids)) - 1
        first, last = first[repeated[first]], last[repeated[first]]
        base, text = rows["start"].to_numpy(), rows["text_id"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(text[row[first]]), pa.array(base[row[first]] + inside[first]),
             pa.array(base[row[last]] + inside[last] + length)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in groups(batches, "gram", "slice"):
            if group["slice"][0].as_py() < 0:  # copies within one text, known to be repeated
                starts, sizes = group["start"].to_numpy(), np.array([len(x) for x in group["around"].to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(group["text_id"].to_numpy()), pa.array(starts), pa.array(starts + sizes)], schema=schema)
                continue
            held.append(group)
            size += group["around"].nbytes
            if size > REFINE_BYTES:
                yield spans(held)
                held, size = [], 0
        if held:
            yield spans(held)
    return run


def _cut():
    schema = pa.schema([("text_id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            rows = []
            for i, text_id in enumerate(batch.column(0).to_pylist()):
                raw = data[offsets[i]:offsets[i + 1]].tobytes()
                kept, end, spans = [], 0, 0
                for span in sorted(zip(batch.column(2)[i].values.to_pylist(), batch.column(3)[i].values.to_pylist())):
                    if span[0] > end or not spans:
                        kept.append(raw[end:span[0]])
                        spans += 1
                    end = max(end, span[1])
                rest = b"".join([*kept, raw[end:]])
                rows.append((text_id, len(raw) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def find_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """What is left of each text without the strings of ``length`` bytes that occur more than once.

    ``documents`` needs ``doc_id`` and ``text`` and keeps all its columns.
    Every occurrence goes, the first included; strings are judged on the
    input, never across two texts.  New columns: ``n_bytes`` (UTF-8),
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the
    bytes left) and ``kept`` (the text left, without characters cut in half).
    A null text counts as empty; repeated rows are copies like any others.
    Texts are told apart by a 64-bit hash.
    """
    own = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.xxhash64(text).alias("text_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                             "text").where(F.octet_length("text") >= length)
    copies = materialize(texts.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")), "texts")
    grams = (texts.mapInArrow(_list_grams(length), "text_id long, doc_id long, grams array<long>")
             .join(copies.select("text_id", "doc_id"), ["text_id", "doc_id"], "left_semi"))
    shared = (grams.select("text_id", "doc_id", F.explode("grams").alias("gram"))
              .withColumn("n", F.count("*").over(Window.partitionBy("gram"))).where("n > 1")
              .groupBy("text_id", "doc_id", "gram").agg(F.max("n").alias("n"))
              .groupBy("text_id", "doc_id").agg(F.collect_list(F.struct(
                  "gram", (F.col("n") > COMMON_ENTRIES).alias("common"))).alias("found")))
    shared = materialize(shared, "shared-grams")
    able = materialize(texts.join(shared, ["text_id", "doc_id"]), "texts-with-shared-grams")
    sought = able.select("text_id", "text", "found.gram", "found.common")
    around = (sought.where(F.exists("common", lambda x: ~x))
              .mapInArrow(_surroundings(length),
                          "gram long, slice long, text_id long, start long, doubled boolean, around binary"))
    salted = F.when(F.col("slice") < 0, F.col("text_id")).otherwise(0)
    spans = (around.repartition("gram", "slice", salted).sortWithinPartitions("gram", "slice")
             .mapInArrow(_repeated_spans(length), "text_id long, start long, stop long"))
    strings = (sought.where(F.exists("common", lambda x: x))
               .mapInArrow(_common_strings(length), "gram long, string long, text_id long, start long"))
    repeated = materialize(strings.groupBy("gram", "string").count().where("count > 1").drop("count"), "common-strings")
    spans = spans.union(strings.join(repeated, ["gram", "string"]).select("text_id", "start", (F.col("start") + length).alias("stop")))
    lone = copies.where("copies = 1").drop("copies")
    spans = (spans.groupBy("text_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).join(lone, "text_id")
             .select("text_id", "doc_id", "spans"))
    cut = (able.join(spans, ["text_id", "doc_id"]).select("text_id", "text", "spans.start", "spans.stop")
           .mapInArrow(_cut(), "text_id long, n_removed long, n_spans long, kept_sha256 string, kept string"))
    whole = copies.where("copies > 1").select(
        "text_id", F.lit(-1).cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit("").alias("kept"))
    bytes_ = F.octet_length(text).cast("long")
    return (documents.select(*[c for c in documents.columns if c not in own], F.xxhash64(text).alias("__text_id"))
            .join(cut.union(whole).withColumnRenamed("text_id", "__text_id"), "__text_id", "left")
            .select(*[c for c in documents.columns if c not in own], bytes_.alias("n_bytes"),
                    F.when(F.col("n_removed") < 0, bytes_).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
                    F.coalesce("kept_sha256", F.sha2(text, 256)).alias("kept_sha256"), F.coalesce("kept", text).alias("kept")))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without the 200-byte strings that occur more than once in all documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
