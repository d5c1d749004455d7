"""Attempt keys.

An application attempt is ``(app_id, attempt_id)``.  Non-YARN applications
have no attempt id; it is stored as ``''`` so that equi-joins on the key keep
those rows (a null never equals anything in a join).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTEMPT = ["app_id", "attempt_id"]
STAGE = ATTEMPT + ["stage_id", "stage_attempt"]
EXECUTION = ATTEMPT + ["execution_id"]
PLAN = EXECUTION + ["phase"]
#: Whole rows that one task sorts or compares, on average.
ROWS_OF_A_TASK = 100_000


def attempt_id_col(col: str = "attempt_id") -> Column:
    """The attempt id with null replaced by ''."""
    return F.coalesce(F.col(col), F.lit(""))


def with_attempt_key(df: DataFrame) -> DataFrame:
    """Replace a null ``attempt_id`` by ``''``."""
    return df.withColumn("attempt_id", attempt_id_col())


def partitions_for(df: DataFrame) -> list[int]:
    """The number of partitions for a shuffle of whole rows, if a large table needs more than the session's.

    It comes as the first arguments of ``repartition``: none where the session's
    number is enough, so that adaptive execution may still join small partitions.
    """
    needed = math.ceil(df.count() / ROWS_OF_A_TASK)
    return [needed] if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
