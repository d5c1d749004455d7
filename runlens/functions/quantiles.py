"""Exact quantiles with the run-history service's index rule.

For ``n`` values sorted ascending, the ``q`` quantile is the element at the
zero-based index ``min(floor(q * n), n - 1)``.  For ``[1, 2, 3, 4]`` the median
is 3, which none of Spark's built-in percentile functions returns, so the rule
is computed here from counts.

The values are first counted per ``(group, value)``; that aggregation is
partial on the map side, so a stage with a billion tasks but ten thousand
distinct durations ships ten thousand rows, not a billion.  Ranks are then
located in two steps (value bins, then values inside the chosen bins), so no
window ever holds all of a huge stage's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.sources.storage import materialize

DEFAULT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def quantile_index(q: Column, n: Column) -> Column:
    """Zero-based index of quantile ``q`` among ``n`` sorted values."""
    return F.least(F.floor(q * n), n - 1)


# Bins per doubling of |value|: a bin spans about 1% of its values, so a bin
# holds few distinct values however many tasks share a stage.
BINS_PER_OCTAVE = 64


def value_bin(value: Column) -> Column:
    """A bin number that never decreases as ``value`` grows (log scale, sign aware)."""
    v = value.cast("double")
    b = F.floor(F.log2(F.abs(v) + 1) * BINS_PER_OCTAVE).cast("long")
    return F.when(v < 0, -b - 1).otherwise(b)


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    quantiles: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """Long rows ``(*group, quantile, value)``; null values are ignored.

    Two levels keep every window small.  Values are counted per
    ``(group, value)`` (map-side partial aggregation); a running count inside
    each value bin is taken in one window partitioned by ``(group, bin)`` and
    stored, since both levels read it.  A running sum over a group's bin
    totals (a few thousand rows at most) then locates, for each quantile, the
    bin holding its rank and the rank inside that bin, and the stored values
    of those bins give the answer.  The result is exact.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_bin", value_bin(F.col(value))))
    in_bin = Window.partitionBy(*group, "_bin")
    ranked = materialize(counted.select(
        *group, value, "_bin", "_cnt",
        F.sum("_cnt").over(in_bin.orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)).alias("_upto2"),
        F.sum("_cnt").over(in_bin).alias("_bcnt")), "value_counts")
    bins = ranked.where(F.col("_upto2") == F.col("_bcnt")).select(*group, "_bin", "_bcnt")
    by_group = Window.partitionBy(*group)
    upto = by_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = bins.select(*group, "_bin", "_bcnt", F.sum("_bcnt").over(upto).alias("_upto"),
                       F.sum("_bcnt").over(by_group).alias("_n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    targets = (bins.withColumn("quantile", F.explode(qs))
               .withColumn("_idx", quantile_index(F.col("quantile"), F.col("_n")))
               .where((F.col("_upto") - F.col("_bcnt") <= F.col("_idx")) & (F.col("_idx") < F.col("_upto")))
               .select(*group, "_bin", "quantile",
                       (F.col("_idx") - (F.col("_upto") - F.col("_bcnt"))).alias("_rank")))
    picked = ranked.join(targets, [*group, "_bin"]).where(
        (F.col("_upto2") - F.col("_cnt") <= F.col("_rank")) & (F.col("_rank") < F.col("_upto2")))
    return picked.select(*group, "quantile", F.col(value).alias("value"))


#: Rows of a group whose values are sorted in one task; the values of larger groups are counted.
SORTED_ROWS = 10_000


def quantiles_of_columns(df: DataFrame, group: Sequence[str], columns: Sequence[str],
                         quantiles: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """One row per group with ``found``, an array of ``(metric, quantile, value)`` for all ``columns``.

    A row travels once with all its values, not once per value.  Groups of more
    than ``SORTED_ROWS`` rows go through :func:`exact_quantiles`, column by
    column, so that no task holds a huge group or a row for each of its values.
    Null values are ignored, and so are rows without a complete group key.
    """
    group = list(group)
    rows = df.select(*group, *columns).dropna(subset=group)
    large = materialize(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") > SORTED_ROWS).select(*group), "large_groups")

    def at(column: str, q: float) -> Column:
        n = F.size(column)
        value = F.get(F.col(column), quantile_index(F.lit(float(q)), n).cast("int"))
        return F.struct(F.lit(column).alias("metric"), F.lit(float(q)).alias("quantile"), value.alias("value"))

    ordered = rows.join(large, group, "left_anti").repartition(*group).groupBy(*group).agg(
        *[F.sort_array(F.collect_list(c)).alias(c) for c in columns])
    found = ordered.select(*group, F.filter(F.array(*[at(c, q) for c in columns for q in quantiles]),
                                            lambda x: x["value"].isNotNull()).alias("found"))
    if large.isEmpty():
        return found
    long = reduce(DataFrame.union, [rows.select(*group, F.lit(c).alias("metric"), F.col(c).alias("value")) for c in columns])
    counted = exact_quantiles(long.join(large, group, "left_semi"), [*group, "metric"], "value", quantiles)
    return found.union(counted.groupBy(*group).agg(F.collect_list(F.struct("metric", "quantile", "value")).alias("found")))


def quantile_columns(df: DataFrame, group: Sequence[str], value: str,
                     named: dict[str, float]) -> DataFrame:
    """One row per group with a column per named quantile, e.g. ``{"p50": 0.5}``."""
    long = quantiles_of_columns(df, group, [value], sorted(set(named.values()))).select(*group, F.inline("found"))
    return long.groupBy(*group).agg(*[
        F.max(F.when(F.col("quantile") == float(q), F.col("value"))).alias(name)
        for name, q in named.items()
    ])
