"""Where jobs write intermediate and output tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only when the session has no
such setting (a local test session) does the library create a fresh folder of
its own and register it as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables (created if unset in a local session)."""
    path = spark.conf.get(_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CONF} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="runlens-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one output."""
    return f"{shared_dir(spark)}/runlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used where a plan reads one intermediate result twice: the result is
    computed once, and the lineage is cut at the stored files.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
