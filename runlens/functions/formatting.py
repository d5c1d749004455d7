"""Report-ready text for times, durations and sizes.

Rounding to the displayed digit is half up, done in integer arithmetic so the
text never depends on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _na() -> Column:
    return F.lit("N/A")


def _half_up(numerator: Column, denominator: int, decimals: int) -> Column:
    """``numerator / denominator`` rounded half up to ``decimals`` places, as text."""
    scale = 10 ** decimals
    units = F.floor((numerator * (2 * scale) + denominator) / (2 * denominator)).cast("long")
    whole = F.floor(units / scale).cast("long")
    frac = F.lpad((units % scale).cast("string"), decimals, "0")
    return F.concat(whole.cast("string"), F.lit("."), frac)


def utc_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss UTC``; null or 0 gives ``N/A``."""
    ts = F.to_utc_timestamp(F.timestamp_millis(epoch_ms), F.current_timezone())
    text = F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))
    return F.when(epoch_ms.isNull() | (epoch_ms == 0), _na()).otherwise(text)


def duration_text(ms: Column) -> Column:
    """``500ms``, ``5.0s``, ``2m 0s`` or ``2h 0m``; null or negative gives ``N/A``."""
    return (F.when(ms.isNull() | (ms < 0), _na())
            .when(ms < 1000, F.concat(ms.cast("string"), F.lit("ms")))
            .when(ms < 60_000, F.concat(_half_up(ms, 1000, 1), F.lit("s")))
            .when(ms < 3_600_000, F.format_string("%dm %ds", F.floor(ms / 60_000).cast("long"),
                                                   F.floor((ms % 60_000) / 1000).cast("long")))
            .otherwise(F.format_string("%dh %dm", F.floor(ms / 3_600_000).cast("long"),
                                       F.floor((ms % 3_600_000) / 60_000).cast("long"))))


def size_text(b: Column) -> Column:
    """Binary sizes: ``512 B``, ``1.5 KB``, ``2.0 MB``, ``3.25 GB``; negative or null ``N/A``."""
    kb, mb, gb = 1024, 1024 ** 2, 1024 ** 3
    return (F.when(b.isNull() | (b < 0), _na())
            .when(b < kb, F.concat(b.cast("string"), F.lit(" B")))
            .when(b < mb, F.concat(_half_up(b, kb, 1), F.lit(" KB")))
            .when(b < gb, F.concat(_half_up(b, mb, 1), F.lit(" MB")))
            .otherwise(F.concat(_half_up(b, gb, 2), F.lit(" GB"))))


def clip(text: Column, width: int) -> Column:
    """The first ``width`` characters of a text."""
    return F.substring(text, 1, width)
