"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from runlens.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it.

    ``links`` has columns ``a`` and ``b`` (long); loops, repeats and nulls are
    ignored, and nodes without a link to another node get no row.  Returns
    ``node`` and ``component``.

    Links are rewired to ever smaller neighbours (alternating large-star and
    small-star steps) until every component is a star around its smallest node,
    which takes a number of steps logarithmic in the component's size.  Every
    step is written to the shared folder, so lineage stays short.
    """
    a, b = F.col("a"), F.col("b")
    links = materialize(links.where(a != b)
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before, state = None, _state(links)
    while state != before:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(least, "u").where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = materialize(large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(least).distinct(), "links")
        before, state = state, _state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
