"""Memory settings such as ``4g``, `` 8G``, ``4096m`` or a bare ``6144`` (MiB)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1024 ** 3
MIB = 1024 ** 2


def memory_bytes(setting: Column) -> Column:
    """Bytes of a JVM memory setting; suffixes k, m, g, t are powers of 1024.

    A bare number means MiB, as in Spark's own memory settings.  Anything that
    does not parse gives null.
    """
    s = F.lower(F.trim(setting))
    m = F.regexp_extract(s, r"^(\d+)([kmgt]?)$", 1)
    unit = F.regexp_extract(s, r"^(\d+)([kmgt]?)$", 2)
    factor = (F.when(unit == "k", F.lit(1024)).when(unit == "m", F.lit(MIB))
              .when(unit == "g", F.lit(GIB)).when(unit == "t", F.lit(1024 ** 4))
              .otherwise(F.lit(MIB)))
    return F.when(m != "", m.try_cast("decimal(38,0)") * factor).cast("double")
