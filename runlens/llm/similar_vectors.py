"""Near-duplicate vectors: navigable small-world graphs over shards.

Vectors are compared only within their label.  Each label's vectors are dealt
to shards; a shard is indexed as a hierarchy of graphs in which every vector
links to near and diverse neighbours.  All vectors of the label search every
shard: from the top graph down, then with a beam in the lowest one.  The beam is
widened until an audit against a full scan finds what it should, and again for any
query whose beam holds nothing but matches; where a beam would hold a good part of the
shard, the shard is scanned.  Matches are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from runlens.llm.components import connected_components
from runlens.sources.storage import materialize

#: Vectors in a shard, neighbours in a graph (twice as many in the lowest), and the first beam.
SHARD_ROWS = 20_000
NEIGHBOURS = 12
BEAM = 48
#: Vectors that search at the same time, vectors that an audit scans at a time, links it needs, and the share it must find.
TOGETHER = 256
AUDIT = 200
LINKS = 1000
RECALL = 0.99


class Graph:
    """A hierarchical navigable small-world graph of unit vectors, built and searched in batches."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        heights = np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, n) - 1
        #: Tall vectors come first, so each level is a prefix of the order.
        self.order = np.argsort(-heights, kind="stable")
        self.vectors = self.vectors[self.order]
        heights = heights[self.order]
        self.levels = [np.full((int((heights >= h).sum()), NEIGHBOURS * (2 if h == 0 else 1)), -1, np.int32)
                       for h in range(int(heights[0]) + 1)]
        done = 1
        while done < n:
            stop = min(n, done + min(TOGETHER, done))
            self._insert(done, stop)
            done = stop
        self._reach_all()

    def _reach_all(self, wanted: int = 3, spare: int = 8) -> None:
        """Extra links to vectors that few others link to, so that searches can arrive at them."""
        links = self.levels[0]
        arriving = np.bincount(links[links >= 0], minlength=len(links))
        extra, used = np.full((len(links), spare), -1, np.int32), np.zeros(len(links), np.int64)
        for node in np.flatnonzero(arriving < wanted).tolist():
            near = links[node][links[node] >= 0]
            for other in near[used[near] < spare][:wanted].tolist():
                extra[other, used[other]] = node
                used[other] += 1
        self.levels[0] = np.hstack([links, extra])

    def _insert(self, low: int, high: int) -> None:
        new = self.vectors[low:high]
        entry = np.zeros((high - low, 1), np.int64)
        among = new @ new.T
        np.fill_diagonal(among, -np.inf)
        for h in range(len(self.levels) - 1, -1, -1):
            links = self.levels[h]
            present = min(low, len(links))
            ids, sims = self._beam(new, entry, links, BEAM if low < len(links) else 1, present)
            entry = ids[:, :1]
            own = min(high, len(links)) - low
            if own <= 0:
                continue
            near = np.argsort(-among[:own, :own], axis=1)[:, :NEIGHBOURS]
            ids = np.concatenate([ids[:own], low + near], axis=1)
            sims = np.concatenate([sims[:own], np.take_along_axis(among[:own, :own], near, 1)], axis=1)
            links[low:low + own] = self._choose(np.where(np.isfinite(sims), ids, -1), sims, links.shape[1] // 2 if h == 0 else links.shape[1], links.shape[1])
            self._link_back(links, low, low + own)

    def _link_back(self, links: np.ndarray, low: int, high: int) -> None:
        source = np.repeat(np.arange(low, high), links.shape[1])
        target = links[low:high].ravel()
        source, target = source[target >= 0], target[target >= 0].astype(np.int64)
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        width = min(int(counts.max(initial=0)), links.shape[1])
        at = first[:, None] + np.arange(width)
        fresh = np.where(np.arange(width) < counts[:, None], source[np.minimum(at, len(source) - 1)], -1)
        for k in range(0, len(nodes), TOGETHER * 4):
            own = nodes[k:k + TOGETHER * 4]
            ids = np.concatenate([links[own], fresh[k:k + TOGETHER * 4]], axis=1).astype(np.int64)
            ids.sort(axis=1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
            sims = np.einsum("bkd,bd->bk", self.vectors[np.maximum(ids, 0)], self.vectors[own])
            links[own] = self._choose(ids, np.where(ids >= 0, sims, -np.inf), links.shape[1] // 2, links.shape[1])

    def _choose(self, ids: np.ndarray, sims: np.ndarray, diverse: int, most: int) -> np.ndarray:
        """Neighbours that are nearer to the vector than to each other, then the nearest others."""
        order = np.argsort(-sims, axis=1)[:, :3 * most]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        ids = np.where(np.isfinite(sims), ids, -1)
        near = self.vectors[np.maximum(ids, 0)]
        pairs = near @ near.transpose(0, 2, 1)
        taken = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            rival = np.where(taken, pairs[:, k], -np.inf).max(axis=1)
            taken[:, k] = (ids[:, k] >= 0) & (rival < sims[:, k]) & (taken.sum(axis=1) < diverse)
        rank = np.where(ids < 0, 2, np.where(taken, 0, 1)) * ids.shape[1] + np.arange(ids.shape[1])
        keep = np.argsort(rank, axis=1)[:, :most]
        out = np.full((len(ids), most), -1, np.int32)
        out[:, :keep.shape[1]] = np.take_along_axis(ids, keep, 1)
        return out

    def _beam(self, queries: np.ndarray, entry: np.ndarray, links: np.ndarray, width: int, present: int):
        """The best ``width`` vectors that each query reaches, with their similarities, best first."""
        b = len(queries)
        rows = np.arange(b)[:, None]
        seen = np.zeros((b, present + 1), bool)  # the last column stands for no neighbour
        seen[:, -1] = True
        seen[rows, entry] = True
        ids = np.full((b, width), present, np.int64)
        sims = np.full((b, width), -np.inf, np.float32)
        open_ = np.zeros((b, width), bool)
        ids[:, :1], open_[:, :1] = entry, True
        sims[:, :1] = np.einsum("bd,bd->b", queries, self.vectors[entry[:, 0]])[:, None]
        step = max(1, min(4, width // 4))
        while open_.any():
            pick = np.argsort(np.where(open_, -sims, np.inf), axis=1, kind="stable")[:, :step]
            use = np.take_along_axis(open_, pick, 1)
            np.put_along_axis(open_, pick, False, 1)
            nodes = np.where(use, np.take_along_axis(ids, pick, 1), 0)
            new = np.where(use[:, :, None], links[nodes], -1).reshape(b, -1)
            new = np.where((new < 0) | (new >= present), present, new)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = present
            new = np.where(seen[rows, new], present, new)
            seen[rows, new] = True
            near = np.einsum("bkd,bd->bk", self.vectors[np.minimum(new, len(self.vectors) - 1)], queries)
            all_sims = np.concatenate([sims, np.where(new < present, near, -np.inf)], axis=1)
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            sims = np.take_along_axis(all_sims, best, 1)
            ids = np.take_along_axis(np.concatenate([ids, new], axis=1), best, 1)
            open_ = np.take_along_axis(np.concatenate([open_, new < present], axis=1), best, 1) & np.isfinite(sims)
        return ids, sims

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in the order of the input) and similarities of the vectors that a beam holds."""
        queries = queries.astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.levels[:0:-1]:
            entry = self._beam(queries, entry, links, 1, len(links))[0]
        ids, sims = self._beam(queries, entry, self.levels[0], min(width, len(self.vectors)), len(self.vectors))
        return np.where(np.isfinite(sims), self.order[np.minimum(ids, len(self.order) - 1)], -1), sims

    def matches(self, queries: np.ndarray, least: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, position) of similarities of at least ``least``; beams full of matches are widened."""
        left = np.arange(len(queries))
        while len(left) and 16 * width <= len(self.vectors):
            again = []
            together = max(1, TOGETHER * BEAM // width)
            for k in range(0, len(left), together):
                own = left[k:k + together]
                ids, sims = self.search(queries[own], width)
                full = sims[:, -1] >= least
                again.append(own[full])
                query, place = np.nonzero((sims >= least) & ~full[:, None])
                yield own[query], ids[query, place]
            left, width = np.concatenate(again), 4 * width
        for k in range(0, len(left), TOGETHER):
            own = left[k:k + TOGETHER]
            query, place = np.nonzero(queries[own].astype(np.float32) @ self.vectors.T >= least)
            yield own[query], self.order[place]


def audited_beam(graph: Graph, vectors: np.ndarray, least: float) -> int:
    """A beam width that finds the share ``RECALL`` of the links that a full scan finds.

    Vectors are scanned in an even selection until they have ``LINKS`` links to
    others, or all are scanned; a vector's match with itself does not count.
    """
    width = BEAM
    if 16 * width > len(vectors):
        return width
    singles, linked, there = vectors.astype(np.float32), [], 0
    order = np.random.default_rng(11).permutation(len(vectors))
    for k in range(0, len(order), AUDIT):
        own = order[k:k + AUDIT]
        near = singles[own] @ singles.T >= least
        near[np.arange(len(own)), own] = False
        counts = near.sum(axis=1)
        linked.append(own[counts > 0])
        there += int(counts.sum())
        if there >= LINKS:
            break
    asked = np.concatenate(linked)
    while len(asked) and 16 * width <= len(vectors):
        if sum(int((place != asked[query]).sum()) for query, place in graph.matches(vectors[asked], least, width)) >= RECALL * there:
            break
        width *= 2
    return width


def _search_shards(cosine: float):
    schema = pa.schema([("row", pa.int64()), ("n", pa.int64()), ("other", pa.int64())])

    def unit(batch: pa.RecordBatch) -> np.ndarray:
        flat = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.float64)
        flat = flat / np.abs(flat).max(axis=1, keepdims=True)
        return flat / np.sqrt((flat ** 2).sum(axis=1, keepdims=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph = None, [], None
        for batch in batches:  # sorted: of each shard, the vectors to index come first
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if tuple(keys[:2, a]) != shard:
                    shard, held, graph = tuple(keys[:2, a]), [], None
                if keys[2, a] == 0:
                    held.append((part.column(3).to_numpy(), unit(part)))
                    continue
                if graph is None:
                    rows = np.concatenate([r for r, _ in held])
                    vectors = np.concatenate([v for _, v in held])
                    graph, team = Graph(vectors), np.arange(len(rows))
                    width = audited_beam(graph, vectors, cosine - 1e-5)
                asked, queries = part.column(3).to_numpy(), unit(part)
                count, first, links = np.zeros(len(asked), np.int64), np.full(len(asked), -1), []
                for query, place in graph.matches(queries, cosine - 1e-5, width):
                    real = np.einsum("ij,ij->i", queries[query], vectors[place]) >= cosine
                    query, place = query[real], place[real]
                    order = np.argsort(query, kind="stable")
                    query, place = query[order], place[order]
                    np.add.at(count, query, rows[place] != asked[query])
                    for own in np.split(np.arange(len(query)), np.flatnonzero(query[1:] != query[:-1]) + 1):
                        if len(own):
                            first[query[own[0]]] = rows[place[own[0]]]
                            teams = np.unique(team[place[own]])
                            if len(teams) > 1:
                                links += [(rows[t], 0, rows[teams[0]]) for t in teams[1:]]
                                team[np.isin(team, teams)] = teams[0]
                found = count > 0
                links += zip(asked[found], count[found], first[found])
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in zip(*links)], schema=schema)
    return run


def similar_vectors(table: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least ``cosine``.

    ``table`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label`` (any type); other columns are not read.  Returns one row per
    input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable, itself included) and
    ``kept`` (whether that is its own).  Nothing links with a null label, or with a
    vector that is null, empty, zero or has null or non-finite parts.  Rows with the same ``vec_id`` are vectors of
    their own.  Vectors of different lengths are never compared.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = materialize(table.select(F.col("vec_id").cast("long"), vector.alias("embedding"), F.xxhash64("label", F.size("embedding")).alias("label"),
                                    F.col("label").isNotNull().alias("labelled"))
                       .withColumn("row", F.monotonically_increasing_id()), "vectors")
    sound = rows.where("labelled and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    shards = sound.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    dealt = sound.join(shards, "label").withColumn("own", F.expr("pmod(xxhash64(row), shards)"))
    asked = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    work = (dealt.select("label", F.col("own").alias("shard"), F.lit(0).alias("side"), "row", "embedding")
            .union(asked.select("label", "shard", F.lit(1).alias("side"), "row", "embedding")))
    n = int(shards.agg(F.sum("shards")).first()[0] or 1)
    found = materialize(work.repartition(min(4 * n, 20_000), "label", "shard").sortWithinPartitions("label", "shard", "side")
                        .mapInArrow(_search_shards(cosine), "row long, n long, other long"), "vector-links")
    teams = connected_components(found.select(F.col("row").alias("a"), F.col("other").alias("b")))
    teams = teams.join(rows.select("vec_id", F.col("row").alias("node")), "node")
    least = teams.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    return (rows.select("vec_id", "row").join(counts, "row", "left")
            .join(teams.join(least, "component").select(F.col("node").alias("row"), "component_id"), "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.93 or more within a label."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
