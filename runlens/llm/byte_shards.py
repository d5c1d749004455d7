"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id.  The
key ranges of the shards come from exact byte counts: each round counts the bytes
below evenly spaced probes inside the ranges that still hold a shard border, and
narrows every such range to the one between two probes.  A border stands as soon
as it is within the tolerance; only then are the rows exchanged, once.

Equal texts are neighbours in that order.  A border that falls into such a group
moves to the group's nearer edge; only a group larger than a shard's share is
divided, by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from runlens.sources.storage import materialize

#: Bits of the key that one round settles: 512 probes in each range.
STEP = 9
BITS = 63
#: Rows that get their slots in one sort.
SLOT_ROWS = 1_000_000


def size_of(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _key(depth: int) -> tuple[Column, Column]:
    """The leading bits of the two-part key that ``depth`` rounds have settled."""
    first, second = F.col("text_key"), F.col("id_key")
    if depth * STEP <= BITS:
        return F.shiftright(first, BITS - depth * STEP), F.lit(0).cast("long")
    return first, F.shiftright(second, 2 * BITS - depth * STEP)


def _start(prefix: tuple[int, int], depth: int) -> tuple[int, int]:
    if depth * STEP <= BITS:
        return prefix[0] << (BITS - depth * STEP), 0
    return prefix[0], prefix[1] << (2 * BITS - depth * STEP)


def find_borders(keyed: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The lowest key of each shard but the first.

    ``keyed`` has ``text_key``, ``id_key`` (63-bit) and ``size``.  A round brings
    at most 512 counts for each open border to the driver, whatever the input.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = {i: i * total / shards for i in range(1, shards)}
    borders: dict[int, tuple[int, int]] = {}
    inside = {i: ((0, 0), 0) for i in targets}  # the range's prefix, and the bytes below it
    for depth in range(1, 2 * BITS // STEP + 1):
        above, own = _key(depth - 1), _key(depth)
        ranges = {prefix for prefix, _ in inside.values()}
        here = F.lit(False)
        for a, b in ranges:
            here = here | ((above[0] == a) & (above[1] == b))
        counts = sorted((tuple(r)[:2], r["bytes"], tuple(r)[3:]) for r in keyed.where(here).groupBy(
            own[0].alias("a"), own[1].alias("b")).agg(F.sum("size").alias("bytes"), F.min(above[0]), F.min(above[1])).collect())
        for i, (prefix, below) in list(inside.items()):
            for value, size, parent in counts:
                if parent != prefix:
                    continue
                if below + size >= targets[i]:
                    # one text's whole group: it stays together unless it is larger than a shard
                    last = depth == 2 * BITS // STEP or depth * STEP == BITS and size <= total / shards
                    before, after = targets[i] - below, below + size - targets[i]
                    if min(before, after) <= tolerance * total / shards or last:
                        borders[i] = _start(value if before <= after else _next(value, depth), depth)
                        del inside[i]
                    else:
                        inside[i] = (value, below)
                    break
                below += size
        if not inside:
            break
    return [borders[i] for i in sorted(borders)]


def _next(value: tuple[int, int], depth: int) -> tuple[int, int]:
    return (value[0] + 1, 0) if depth * STEP <= BITS else (value[0], value[1] + 1)


def shard_by_bytes(documents: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Each row with its ``shard`` (0 to ``shards`` - 1) and ``slot`` in it (gapless from 0).

    ``documents`` needs ``doc_id`` and ``text`` and keeps all its columns (own
    columns of those two names are replaced).  A border lies within
    ``tolerance`` of a shard's share, or as near as whole groups of equal texts allow; rows equal in both id and
    text are never parted.  Null ids and texts are ordinary values; an empty table gives an
    empty result.
    """
    keep = [c for c in documents.columns if c not in ("shard", "slot")]
    keyed = documents.select(
        *keep, size_of(F.col("text")).alias("__size"),
        F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1).alias("__text_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(11), "doc_id", "text"), 1).alias("__id_key"))
    narrow = materialize(keyed.select(F.col("__size").alias("size"), F.col("__text_key").alias("text_key"),
                                      F.col("__id_key").alias("id_key")), "shard-keys")
    shard = F.lit(0)
    for a, b in find_borders(narrow, shards, tolerance):
        shard = shard + ((F.col("__text_key") > a) | ((F.col("__text_key") == a) & (F.col("__id_key") >= b))).cast("int")
    parts = 1 + narrow.count() // (SLOT_ROWS * shards)
    placed = keyed.withColumns({"shard": shard, "__part": F.expr(f"pmod(__id_key, {parts * 8})")})
    slim = narrow.toDF("__size", "__text_key", "__id_key")
    sizes = slim.groupBy(shard.alias("shard"), F.expr(f"pmod(__id_key, {parts * 8})").alias("__part")).count()
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    order = Window.partitionBy("shard", "__part").orderBy("__text_key", "__id_key")
    # one row per shard and part: a few bytes for every 125,000 documents
    return (placed.withColumn("__row", F.row_number().over(order)).join(F.broadcast(sizes), ["shard", "__part"])
            .select(*keep, "shard", (F.col("__before") + F.col("__row") - 1).alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, with size and checksum of each text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", size_of(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_by_bytes(documents).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))
