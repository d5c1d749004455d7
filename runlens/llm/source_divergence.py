"""How far the words of each source are from those of other sources.

Terms are counted by single-pass in-memory indexing.  A task adds texts to a block
of postings until the block is full, then passes it on as a run in term order.  The
runs meet in hash shards, where Spark's sort merges them and neighbouring postings
are added up.  Pairs of sources are compared as if no term occurred in either of
them; every term that does occur corrects the pairs it touches.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from runlens.sources.storage import materialize

#: Postings in a full block, about 100 MB.
BLOCK = 400_000
#: Bytes of a text that are split into terms at once.
PIECE = 1 << 20
#: Terms that are corrected together.
SLICE = 20_000
#: Shares are counted in parts of this.
UNIT = 1_000_000_000

#: Letters A-Z in lower case, a-z and all bytes of other characters stand for themselves, the rest for a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

RUN = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])
TERM = pa.schema([("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, about ``PIECE`` bytes at a time."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


def _run(counts: dict[tuple, Counter], docs: dict[tuple, Counter]) -> pa.RecordBatch:
    """A full block's postings in order of term, language and source."""
    groups = sorted(counts)
    sizes = [len(counts[g]) for g in groups]
    terms = pa.array(list(chain.from_iterable(counts[g] for g in groups)), pa.binary())
    order = pc.sort_indices(terms)  # keeps the order of groups
    group = np.repeat(np.arange(len(groups)), sizes)[order.to_numpy()]
    langs, sources = (pa.array([g[k] for g in groups], pa.string()).take(pa.array(group)) for k in (0, 1))
    count, seen = (np.fromiter(chain.from_iterable(values), np.int64, len(terms))[order.to_numpy()] for values in (
        (counts[g].values() for g in groups), (map(docs[g].__getitem__, counts[g]) for g in groups)))
    return pa.RecordBatch.from_arrays([langs, terms.take(order).cast(pa.string()), sources, pa.array(count), pa.array(seen)], schema=RUN)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of postings: each term's occurrences and documents per language and source."""
    counts, docs, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
            own, seen = counts[lang, source], set()
            size -= len(own)
            for terms in _pieces(text.as_buffer().to_pybytes()):
                own.update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
            size += len(own)
            if size >= BLOCK:
                yield _run(counts, docs)
                counts, docs, size = defaultdict(Counter), defaultdict(Counter), 0
    yield _run(counts, docs)


def _merge(min_docs: int):
    """Adds up the postings of each term, which follow each other, and keeps terms of enough documents."""
    def finish(found: pa.Table) -> Iterator[pa.RecordBatch]:
        terms = found.group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum"), ("source", "list"), ("count", "list")])
        terms = terms.filter(pc.greater_equal(terms["docs_sum"], min_docs)).select(["lang", "term", "source_list", "count_list"])
        yield from terms.rename_columns(TERM.names).cast(TERM).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = RUN.empty_table()
        for batch in batches:
            if not batch.num_rows:
                continue
            found = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(RUN)])
            lang, term = found["lang"][-1], found["term"][-1]  # read here, as groups come in any order
            found = found.group_by(["lang", "term", "source"], use_threads=False).aggregate([("count", "sum"), ("docs", "sum")]).rename_columns(RUN.names)
            last = pc.and_(pc.equal(found["lang"], lang), pc.equal(found["term"], term))
            yield from finish(found.filter(pc.invert(last)))
            held = found.filter(last)  # one row per source at most
        yield from finish(held)
    return run


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * count / total), exact for totals up to 9 * 10**15."""
    out, rest = np.divmod(count, total)
    for _ in range(3):  # three digits at a time, so that nothing exceeds 64 bits
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


CORRECTION = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _correct(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """What the terms of one slice add to each pair of sources, and each source's own typical terms."""
    names = sources["source"].to_pylist()
    place = {s: i for i, s in enumerate(names)}
    smooth = 2 * (sources["terms"][0].as_py() if len(names) else 0)
    totals = sources["total"].to_numpy() + smooth
    none = share(np.full(len(names), 2), np.maximum(totals, 1))
    base = distance(none[:, None], none[None, :])
    either, both = np.zeros((2, len(names), len(names)), np.int64)
    typical = []
    step = max(1, (1 << 20) // max(len(names), 1))
    for start in range(0, len(terms), step):
        part = terms.slice(start, step).combine_chunks()
        lists, listed = part["counts"].combine_chunks(), part["sources"].combine_chunks()
        row = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        column = np.fromiter(map(place.__getitem__, listed.flatten().to_pylist()), np.int64, len(row))
        counts = np.zeros((len(part), len(names)), np.int64)
        counts[row, column] = lists.flatten().to_numpy()
        p, has = share(counts + 2, totals), counts > 0
        for i in range(len(names)):
            own = has[:, i]
            change = distance(p[own, i:i + 1], p[own]) - base[i]
            either[i] += change.sum(axis=0)
            both[i] += (change * has[own]).sum(axis=0)
        q = share(counts.sum(axis=1) + 2, int(sources["total"].to_numpy().sum()) + smooth)
        at, of = np.nonzero(has & (p > q[:, None]))
        typical.append((of, part["term"].take(pa.array(at)), distance(p[at, of], q[at])))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    names = pa.array(names, pa.string())

    def rows(kind: str, of: np.ndarray, items, values: np.ndarray) -> pa.Table:
        return pa.table([pa.repeat(key[0], len(of)), names.take(pa.array(of)), pa.repeat(pa.scalar(kind), len(of)), items, pa.array(values)],
                        schema=CORRECTION)
    return pa.concat_tables([rows("pair", a, names.take(pa.array(b)), (either + either.T - both)[a, b]),
                             *(rows("term", *t) for t in typical)])


def _share_of_none(total: Column) -> Column:
    """As ``share`` of 2, the count of a term that does not occur, for a column."""
    return F.call_function("div", F.lit(2 * UNIT), total) + 1


def source_divergence(documents: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Each source's distance to the other sources of its language, and the terms typical of it.

    ``documents`` needs ``text``, ``lang`` and ``source``; null counts as ''.
    Terms are runs of letters A-Z (in lower case) and of characters beyond ASCII.
    A language keeps the terms that at least ``min_docs`` of its documents hold.
    A source's share of a term is 1 + floor(10**9 * (count + 2) / (N + 2 * V)), with N
    occurrences of V kept terms; the distance of shares p and q is
    floor((p - q)**2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (ties by
    item).  Part ``pair`` has every other source of the language with the sum of
    distances over all its terms; a language of one source has none.  Part ``term``
    has up to ``top_terms`` terms that are more frequent in the source than in its
    whole language.  Repeated rows count as often as they stand there; an empty
    table gives an empty result.
    """
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    groups = materialize(texts.select("lang", "source").distinct(), "sources")
    terms = materialize(texts.mapInArrow(_index, "lang string, term string, source string, count long, docs long")
                        .repartition("term", "lang").sortWithinPartitions("term", "lang")
                        .mapInArrow(_merge(min_docs), "lang string, term string, sources array<string>, counts array<long>"), "terms")

    posting = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("p"))
    totals = posting.groupBy("lang", F.col("p.sources").alias("source")).agg(F.sum("p.counts").alias("total"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = materialize(groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
                         .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")), "source-totals")

    slices = 1 + terms.count() // SLICE
    sliced = terms.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    every = groups.where("terms > 0").withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(int(slices - 1)))))
    found = materialize(sliced.groupBy("lang", "slice").cogroup(every.groupBy("lang", "slice")).applyInArrow(
        _correct, "lang string, source string, part string, item string, value long"), "divergence")

    none = groups.select("lang", "source", "terms", F.when(F.col("terms") > 0, _share_of_none(F.col("total") + 2 * F.col("terms")))
                         .otherwise(1).alias("p"))
    other = none.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    unseen = none.join(other, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("terms") * F.expr("(p - q) * (p - q) div (p + q)")).alias("value"))
    pairs = (unseen.union(found.where("part = 'pair'").select("lang", "source", "item", "value"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")).union(
        typical.select("lang", "source", "part", "item", "value", "rank"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The distances between all sources of each language, and the ten terms most typical of each source."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
