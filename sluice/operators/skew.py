"""Letting Spark split a hot key in a join with a grouped table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def own_shuffle(grouped: DataFrame) -> DataFrame:
    """Deal a grouped table out evenly, so that a join on the grouping's keys shuffles it anew.

    Spark splits a skewed partition only if both sides of the join come straight from a shuffle made
    for it. A grouped table would otherwise keep the grouping's partitions, and a key with a third of the
    other side's rows would land in one task. Meant for tables much smaller than the other side.
    """
    return grouped.repartition(grouped.sparkSession.sparkContext.defaultParallelism)
