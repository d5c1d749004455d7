"""Operators over run history.

Every operator is ``op(spark, source, **params) -> DataFrame`` where
``source`` is a folder of captured tables or a :class:`runlens.RunHistory`.
Operators are whole-fleet DataFrame jobs: they group by the attempt key
rather than looping over applications, and never collect data to the driver.
"""
