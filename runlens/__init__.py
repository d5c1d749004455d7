"""runlens: Spark-native analytics over Spark run history.

The library turns run-history snapshots and raw event logs of any number of
Spark applications into typed tables, and answers listing, summary,
diagnostic and run-comparison questions over all applications at once as
ordinary DataFrame jobs.  An application id is only a filter, never a loop.

Every public operator has the signature ``op(spark, source, **params)``
where ``source`` is either a folder holding the input tables or a
:class:`runlens.history.RunHistory` built from DataFrames.
"""

from runlens.history import RunHistory

__all__ = ["RunHistory"]
