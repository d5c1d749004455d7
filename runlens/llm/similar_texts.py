"""Near-duplicate texts: an exact Jaccard join on word n-grams.

1. Every text becomes its set of distinct word n-grams, with a bitmap of the
   set; texts with equal sets form one class, and one member stands for it.
2. Each set gets ``KEYS`` keys, each made of a few minimum hashes under their own
   mixing functions.  Similar sets share a key with probability 0.6 or more, so
   they share none with probability ``0.4 ** KEYS`` at most, under one in a
   million million.  Texts that only have a common passage rarely share all hashes
   of a key.  Each key found in several classes makes a bucket.
3. Each class is compared with the few bucket leaders it shares most keys with.
   Leaders are sets with the commonest keys, so they lie in the middle of their
   group.  That joins large groups of copies by a few comparisons a member.
4. Buckets that still hold several groups get a signature tree: each node has
   the OR of its members' bitmaps and the range of their sizes.  The tree is
   walked against itself, and a pair of nodes is left as soon as the largest
   overlap that bitmaps and sizes allow is too small, or when both lie in one
   group.  There is one tree for each width of bitmap.  The pairs that remain are
   compared exactly in the same task, and only links that join groups leave it, so
   a bucket of many texts that are almost alike gives fewer rows than it has members.

A large bucket is cut into blocks, and every pair of blocks is one group of
work, so no task holds a large bucket and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from runlens.llm.arrow_text import groups, mix, text_shingles
from runlens.llm.components import connected_components
from runlens.sources.storage import materialize

#: Shingles, of 8 bytes each, and sets that one side of a group of work holds.
BLOCK_SHINGLES = 4_000_000
BLOCK_SETS = 5_000
#: Keys kept of each set, and the most minimum hashes that make one.
KEYS = 32
JOINED = 4
SEEDS = mix(np.arange(1, KEYS * JOINED + 1, dtype=np.uint64)) | np.uint64(1)
#: Bytes of sets that one side of a group of exact comparisons holds.
BLOCK_BYTES = 32_000_000
#: Pairs in a group of exact comparisons, on average, where a cluster is cut.
BLOCK_PAIRS = 20_000
#: Bits that tell tasks which texts are asked for (2 MB).
MARKS = 1 << 24
#: Leaders of a bucket, and keys that a set must share with one to be compared with it first.
LEADERS = 4
LEADING = KEYS // 2
#: Sets in a leaf of the signature tree.
LEAF = 8


def _width_of(size: int) -> int:
    return 1 << max(6, (4 * size - 1).bit_length())


def bitmap(s: np.ndarray) -> bytes:
    """One bit per hash, in a power of two of at least four times as many bits."""
    bits = np.zeros(_width_of(len(s)), dtype=bool)
    bits[(s & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def hashes_in_key(percent: int) -> int:
    """The most minimum hashes a key can join while similar sets share it with probability 0.6 or more."""
    return max([n for n in range(1, JOINED + 1) if (percent / 100) ** n >= 0.6], default=1)


def keys_of(s: np.ndarray, joined: int) -> np.ndarray:
    """``KEYS`` keys of a set, each from ``joined`` minimum hashes; an empty set has none."""
    if not len(s):
        return s
    seeds = SEEDS[:KEYS * joined]
    least = np.minimum.reduce([(s[k:k + 4096, None] * seeds).min(axis=0) for k in range(0, len(s), 4096)])
    return np.add.reduce(mix(least).reshape(joined, KEYS))


def _describe(width: int, joined: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("keys", pa.list_(pa.int64())), ("bitmap", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, keys, ends, maps = [], [], [], [], [0], []
            for s in text_shingles(batch.column(1), width):
                sizes.append(len(s))
                first.append(np.add.reduce(s))
                second.append(np.add.reduce(mix(s + np.uint64(1))))
                keys.append(keys_of(s, joined))
                ends.append(ends[-1] + len(keys[-1]))
                maps.append(bitmap(s))
            longs = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
            flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *longs,
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), pa.array(maps, pa.binary())],
                schema=schema)
    return run


def _with_sets(width: int, wanted: np.ndarray):
    """The shingle sets of texts whose mark is among the ``wanted`` bits."""
    schema = pa.schema([("doc_id", pa.int64()), ("a_set", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((wanted[mark >> 6] >> (mark & 63)) & 1 == 1))
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                sets = list(text_shingles(part.column(1), width))
                names = np.array([np.add.reduce(s) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names), pa.array([s.tobytes() for s in sets], pa.binary())], schema=schema)
    return run


def _sets_of(texts: DataFrame, asked: DataFrame, width: int) -> DataFrame:
    """The shingle sets of all texts whose ``doc_id`` is in ``asked``, and of a few others, without moving the texts.

    Which texts are asked for goes to the tasks as ``MARKS`` bits, whatever their number.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    asked = asked.select(mark.alias("mark"))
    wanted = np.zeros(MARKS // 64, np.int64)
    for place, bits in asked.groupBy(F.shiftright("mark", 6)).agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 as int)))")).toLocalIterator():
        wanted[place] = bits
    return texts.select("doc_id", "text", mark.alias("mark")).where("doc_id is not null").mapInArrow(
        _with_sets(width, wanted), "doc_id long, a_set long, shingles binary")


class SignatureTree:
    """Sets in an order that puts like ones together, under nodes with OR-combined bitmaps and size ranges.

    ``words`` is the width of the wider of the two trees that are compared.
    Narrower bitmaps are repeated up to it: a repeated bit stands for every place
    that its elements may take, so bounds stay safe.
    """

    def __init__(self, bitmaps: list[np.ndarray], sizes: np.ndarray, words: int):
        self.sizes = sizes
        #: Elements of a set beyond its set bits: overlap that bitmaps cannot show.
        self.hidden = sizes - np.array([int(np.bitwise_count(m).sum()) for m in bitmaps])
        self.maps = np.stack([np.tile(m, words // len(m)) for m in bitmaps])
        self.nodes: list[tuple] = []  # low, high, bitmap, smallest, largest, hidden, children
        level = [self._node(k, min(k + LEAF, len(sizes)), self.maps[k:k + LEAF], ())
                 for k in range(0, len(sizes), LEAF)]
        while len(level) > 1:
            level = [self._node(self.nodes[own[0]][0], self.nodes[own[-1]][1],
                                np.stack([self.nodes[k][2] for k in own]), tuple(own))
                     for own in (level[k:k + 4] for k in range(0, len(level), 4))]
        self.root = level[0]

    def _node(self, low: int, high: int, maps: np.ndarray, children: tuple) -> int:
        sizes = self.sizes[low:high]
        self.nodes.append((low, high, np.bitwise_or.reduce(maps, axis=0), int(sizes.min()), int(sizes.max()),
                           int(self.hidden[low:high].max()), children))
        return len(self.nodes) - 1


def candidate_pairs(p: SignatureTree, q: SignatureTree, percent: int, of_p: np.ndarray, of_q: np.ndarray
                    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (positions in ``p`` and ``q``) from different groups that may be similar enough.

    ``of_p`` and ``of_q`` name each set's group so far.  With ``p is q`` each
    pair comes once.
    """
    stack = [(p.root, q.root)]
    while stack:
        i, j = stack.pop()
        a_low, a_high, a_map, a_min, a_max, a_hidden, a_kids = p.nodes[i]
        b_low, b_high, b_map, b_min, b_max, b_hidden, b_kids = q.nodes[j]
        if 100 * a_max < percent * b_min or 100 * b_max < percent * a_min:
            continue
        overlap = min(int(np.bitwise_count(a_map & b_map).sum()) + min(a_hidden, b_hidden), a_max, b_max)
        if 100 * overlap < percent * (a_min + b_min - overlap):
            continue
        a_groups, b_groups = of_p[a_low:a_high], of_q[b_low:b_high]
        if (a_groups == b_groups[0]).all() and (b_groups == b_groups[0]).all():
            continue
        if p is q and i == j and a_kids:
            stack += [(x, y) for n, x in enumerate(a_kids) for y in a_kids[n:]]
        elif a_kids and (not b_kids or a_high - a_low >= b_high - b_low):
            stack += [(k, j) for k in a_kids]
        elif b_kids:
            stack += [(i, k) for k in b_kids]
        else:
            most = np.bitwise_count(p.maps[a_low:a_high, None] & q.maps[None, b_low:b_high]).sum(axis=2, dtype=np.int64)
            most += np.minimum(p.hidden[a_low:a_high, None], q.hidden[None, b_low:b_high])
            m, n = p.sizes[a_low:a_high, None], q.sizes[None, b_low:b_high]
            most = np.minimum(most, np.minimum(m, n))
            able = (100 * most >= percent * (m + n - most)) & (a_groups[:, None] != b_groups[None])
            if p is q and i == j:
                able = np.triu(able, 1)
            x, y = np.nonzero(able)
            if len(x):
                yield a_low + x, b_low + y


def _search_buckets(percent: int):
    schema = pa.schema([(c, pa.int64()) for c in ("cluster", "a", "a_set", "b", "b_set")])

    def tree(group: pa.Table, own: np.ndarray, width: int) -> SignatureTree:
        maps = group["bitmap"].take(pa.array(own))
        return SignatureTree([np.frombuffer(m.as_buffer(), np.uint64) for m in maps],
                             group["n_shingles"].to_numpy()[own], width // 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket", "low", "high"):
            ids, sets, team, at, sizes = (group[c].to_numpy() for c in ("class_id", "set_a", "team", "side", "n_shingles"))
            # A large group's sets lie together, so that the tree leaves them in a few steps.
            _, which, members = np.unique(team, return_inverse=True, return_counts=True)
            order = np.lexsort((ids, sizes, np.where(members[which] > LEAF, which, -1)))
            widths = np.array([_width_of(int(n)) for n in sizes])
            sides = [{int(w): order[(at[order] == k) & (widths[order] == w)] for w in np.unique(widths[at == k])} for k in (0, 1)]
            alone = group["low"][0] == group["high"][0]
            keys = np.array(group["keys"].combine_chunks().flatten()).reshape(len(ids), KEYS)
            bucket = group["bucket"][0].as_py()

            def here_first(pairs):
                """The pairs that meet in no bucket with a smaller key."""
                x, y = (np.concatenate(side) for side in zip(*pairs))
                first = np.where(keys[x] == keys[y], keys[x], np.iinfo(np.int64).max).min(axis=1) == bucket
                x, y = x[first], y[first]
                return pa.RecordBatch.from_arrays([pa.array(v) for v in (np.full(len(x), bucket), ids[x], sets[x], ids[y], sets[y])], schema=schema)

            pairs, size = [], 0
            for (v, left), (w, right) in product(sides[0].items(), sides[0 if alone else 1].items()):
                if (alone and v > w or 100 * sizes[left].max() < percent * sizes[right].min()
                        or 100 * sizes[right].max() < percent * sizes[left].min()):
                    continue
                p = tree(group, left, max(v, w))
                q = p if alone and v == w else tree(group, right, max(v, w))
                for x, y in candidate_pairs(p, q, percent, team[left], team[right]):
                    pairs.append((left[x], right[y]))
                    size += len(x)
                    if size > 20_000:
                        yield here_first(pairs)
                        pairs, size = [], 0
            if pairs:
                yield here_first(pairs)
    return run


class Groups:
    """Groups of sets that grow as links between them are found."""

    def __init__(self, sets: dict[tuple[int, int], np.ndarray], team: dict[tuple[int, int], object], percent: int):
        self.sets, self.percent = sets, percent
        self.team = team | {k: k for k in team.values()}

    def top(self, k):
        while self.team[k] != k:
            self.team[k] = k = self.team[self.team[k]]
        return k

    def join(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        """Whether two sets are similar and were in different groups, which are one from now on."""
        if (p := self.top(x)) == (q := self.top(y)):
            return False
        both = np.concatenate([self.sets[x], self.sets[y]])
        both.sort()
        overlap = int((both[1:] == both[:-1]).sum())
        if 100 * overlap < self.percent * (len(both) - overlap):
            return False
        self.team[p] = q
        return True


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _join_buckets(percent: int):
    """Links that join the groups of a bucket: its candidate pairs, compared exactly where they are found."""
    search = _search_buckets(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket", "low", "high"):
            names = list(zip(group["class_id"].to_pylist(), group["set_a"].to_pylist()))
            sets = {k: np.frombuffer(s.as_buffer(), np.uint64) for k, s in zip(names, group["shingles"])}
            joined = Groups(sets, dict(zip(names, group["team"].to_pylist())), percent)
            for pairs in search(iter(group.drop_columns("shingles").to_batches())):
                a, a_set, b, b_set = (pairs[c].to_pylist() for c in ("a", "a_set", "b", "b_set"))
                found = [(x, y) for x, s, y, t in zip(a, a_set, b, b_set) if joined.join((x, s), (y, t))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], schema=LINKS)
    return run


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "cluster", "low", "high"):
            a, a_set, b, b_set = (pc.fill_null(group[c], 0).to_numpy() for c in ("a", "a_set", "b", "b_set"))
            is_set = group["shingles"].is_valid().to_numpy()
            sets = {(a[i], a_set[i]): np.frombuffer(group["shingles"][int(i)].as_buffer(), np.uint64)
                    for i in np.flatnonzero(is_set)}
            joined = Groups(sets, {k: k for k in sets}, percent)
            found = [i for i in np.flatnonzero(~is_set) if joined.join((a[i], a_set[i]), (b[i], b_set[i]))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(a[found]), pa.array(b[found])], schema=LINKS)
    return run


def similar_texts(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose word n-gram sets overlap by ``percent`` or more.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not
    read.  Words are lower-cased (A-Z); a text of fewer than ``width`` words
    counts as one n-gram.  Two texts link when 100 * |A & B| >= percent * |A | B|.

    Returns ``doc_id``, ``n_shingles`` (size of the text's set) and
    ``component_id``, the smallest ``doc_id`` reachable over links, one row per
    input row.  Texts without words (null included) link with nothing.  Rows
    without ``doc_id`` come back too: they take the group of texts equal to
    theirs, else null.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    described = materialize(texts.mapInArrow(
        _describe(width, hashes_in_key(percent)), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, bitmap binary"),
        "shingles")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (described.where("n_shingles > 0").groupBy(*same_set)
               .agg(F.min_by(F.struct("doc_id", "keys", "bitmap"), "doc_id").alias("one"))
               .where("one is not null").select(*same_set, F.col("one.doc_id").alias("class_id"), "one.keys", "one.bitmap"))
    classes = materialize(classes, "text-classes")
    links = connected_components(_links(texts, classes, width, percent))
    named = (classes.drop("keys", "bitmap").join(links, F.col("class_id") == F.col("node"), "left")
             .select(*same_set, F.coalesce("component", "class_id").alias("component_id")))
    return (described.drop("keys", "bitmap").join(named, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _links(texts: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    own = classes.select(F.explode("keys").alias("key"), "class_id", "set_a", "n_shingles")
    often = materialize(own.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    shared = materialize(own.join(often, "key"), "shared-shingles")
    # The sets whose keys most others have, too, are nearest to what a group was copied from.  There may be many of
    # them, so each mixing function chooses among equals anew.
    middle = shared.groupBy("class_id", "set_a").agg(F.sum("n").alias("shares"))
    leader = F.struct("class_id", "set_a")
    leaders = materialize(shared.join(middle, ["class_id", "set_a"]).groupBy("key").agg(F.array_distinct(F.array(*[
        F.max_by(leader, F.struct("shares", F.xxhash64(F.lit(k), "class_id"), "set_a")) for k in range(LEADERS)])).alias("leaders")), "leaders")
    nearest = (shared.join(leaders, "key").select("class_id", "set_a", F.explode("leaders").alias("leader"))
               .where("class_id != leader.class_id or set_a != leader.set_a")
               .groupBy("class_id", "set_a", "leader").count().where(F.col("count") >= LEADING)
               .select(F.col("class_id").alias("a"), F.col("set_a").alias("a_set"),
                       F.col("leader.class_id").alias("b"), F.col("leader.set_a").alias("b_set")))
    teams = connected_components(_similar(nearest.withColumn("cluster", F.col("b")), texts, width, percent))
    seen = materialize(shared.join(teams, F.col("class_id") == F.col("node"), "left")
                       .select("key", "class_id", "set_a", "n_shingles", F.coalesce("component", "class_id").alias("team")), "buckets")
    buckets = (seen.groupBy("key")
               .agg(F.count("*").alias("n"), F.min("class_id").alias("first"), F.max("class_id").alias("last"),
                    F.bit_xor(F.xxhash64("class_id", "set_a")).alias("who"), F.sum("n_shingles").alias("weight"),
                    F.min("team").alias("low"), F.max("team").alias("high"))
               .where("low != high").groupBy("n", "first", "last", "who", "weight").agg(F.min("key").alias("key"))
               .select("key", F.ceil(F.greatest(F.col("weight") / BLOCK_SHINGLES, F.col("n") / BLOCK_SETS)).cast("int").alias("blocks")))
    one = ["class_id", "set_a"]
    members = materialize(seen.join(buckets, "key"), "bucket-members")
    asked = members.select(*one).distinct()
    sets = (_sets_of(texts, asked.select(F.col("class_id").alias("doc_id")), width)
            .withColumnsRenamed({"doc_id": "class_id", "a_set": "set_a"}).join(asked, one, "left_semi").dropDuplicates(one))
    placed = (members.join(classes.select(*one, "bitmap", "keys").join(sets, one), one)
              .withColumn("block", F.expr("cast(pmod(xxhash64(class_id, 7), blocks) as int)"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("key").alias("bucket"), F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), F.expr("if(block > other, 1, 0)").alias("side"),
                      *one, "team", "n_shingles", "bitmap", "keys", "shingles"))
    joined = (placed.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
              .mapInArrow(_join_buckets(percent), "a long, b long"))
    return teams.select(F.col("node").alias("a"), F.col("component").alias("b")).union(joined)


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join the sets of similar pairs, compared exactly.

    Pairs come with a ``cluster``: a leader that they have in common.  Each set travels
    to its clusters once, or once per pair of blocks where a cluster is large.
    """
    asked = materialize(pairs, "pairs")
    members = asked.select("cluster", F.explode(F.array("a", "b")).alias("node")).distinct()
    own = materialize(_sets_of(texts, members.select(F.col("node").alias("doc_id")), width).join(members, F.col("doc_id") == F.col("node"))
                      .select("cluster", F.col("doc_id").alias("a"), "a_set", "shingles"), "shingle-sets")
    # stored, so that Spark can split the sets of a large cluster among tasks
    sizes = materialize(own.groupBy("cluster").agg(F.sum(F.length("shingles")).alias("bytes"))
             .join(asked.groupBy("cluster").count(), "cluster")
             .select("cluster", F.ceil(F.greatest(F.col("bytes") / BLOCK_BYTES, F.sqrt(F.col("count") / BLOCK_PAIRS)))
                     .cast("int").alias("blocks")), "cluster-sizes")
    block = "cast(pmod(xxhash64({}, 7), blocks) as int)"
    sets = (own.join(sizes, "cluster").withColumn("block", F.expr(block.format("a")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "a", "a_set", F.lit(None).cast("long").alias("b"), F.lit(None).cast("long").alias("b_set"), "shingles"))
    asked = (asked.join(sizes, "cluster").withColumns({"x": F.expr(block.format("a")), "y": F.expr(block.format("b"))})
             .select("cluster", F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high"),
                     "a", "a_set", "b", "b_set", F.lit(None).cast("binary").alias("shingles")))
    return (sets.union(asked).repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
            .mapInArrow(_compare(percent), "a long, b long"))


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word n-grams, overlap of 85 % or more."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
