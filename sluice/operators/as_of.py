"""As-of join: give each event the one version of its key that was valid at its time.

Events and versions are merged in time order per key and stretch of time, and each event takes the last
version before it. An event with no version in its own stretch takes the one carried over from earlier
stretches; these are found on one row per key and stretch. So no event is paired with more than one version,
and a key that holds a large part of all events is spread over its stretches. Where every key has few rows,
the stretches can be left out, and one shuffle by key does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def as_of_join(events: DataFrame, versions: DataFrame, keys: Sequence[str], event_time: Column, version_time: Column,
               columns: Sequence[str], *, at_same_time: bool = True,
               stretch_seconds: int | None = DAY_SECONDS) -> DataFrame:
    """Add ``columns`` of the latest version with equal ``keys`` whose time isn't after the event's.

    Events without such a version, or with a NULL key or time, get NULLs; no event is lost. Of versions with
    the same key and time, the one with the greatest values counts, compared in the order of ``columns``.
    Versions with a NULL time take no part. With ``at_same_time=False`` a version must be older than the event.
    Both times are timestamps. ``keys`` must have the same names in both tables.

    With ``stretch_seconds=None`` all rows of a key meet in one task, and the result stays dealt by ``keys``. Use it
    only if no key, NULL included, can hold a large part of the events or versions.
    """
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns if c not in keys])
    version = F.struct(*[F.col(f"`{c}`") for c in columns])
    names = [f"_k{i}" for i in range(len(keys))]

    def part(df: DataFrame, time: Column, is_event: int, row: Column) -> DataFrame:
        taken = df.select(*[F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)], time.alias("_time"),
                          F.lit(is_event).alias("_event"), row.alias("_row"))
        matchable = F.col("_time").isNotNull()
        for n in names:
            matchable = matchable & F.col(n).isNotNull()
        taken = taken.withColumn("_matchable", matchable)
        if stretch_seconds is None:
            return taken
        stretch = F.floor(F.unix_seconds("_time") / stretch_seconds)
        # Events that can't match are dealt out by their content, so that many of them never meet in one task.
        return taken.withColumn("_stretch", F.when(matchable, stretch).otherwise(F.xxhash64("_row")))

    e = part(events, event_time, 1, event).withColumnRenamed("_row", "_of_event")
    v = part(versions, version_time, 0, version).where("_matchable").withColumnRenamed("_row", "_version")
    merged = e.unionByName(v, allowMissingColumns=True)

    order = [F.col("_time"), F.col("_event") if at_same_time else F.col("_event").desc(), F.col("_version")]
    groups = names if stretch_seconds is None else [*names, "_stretch"]
    so_far = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    in_stretch = merged.withColumn("_found", F.last("_version", ignorenulls=True).over(so_far)).where("_event = 1")
    # Keys are taken from the columns that the rows were dealt by, so that Spark knows how the result is dealt.
    key_columns = {k: F.col(n) for k, n in zip(keys, names)}
    result = [key_columns.get(c, F.col("_of_event").getField(c)).alias(c) for c in events.columns]
    result += [F.col("_found").getField(c).alias(c) for c in columns]
    if stretch_seconds is None:
        return in_stretch.select(*result)

    newest = merged.where("_matchable").groupBy(*names, "_stretch").agg(
        F.max(F.when(F.col("_event") == 0, F.struct("_time", "_version"))).alias("_newest"))
    earlier = Window.partitionBy(*names).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.withColumn("_carried", F.last("_newest", ignorenulls=True).over(earlier)["_version"]).drop("_newest")

    found = F.when(F.col("_matchable"), F.coalesce("_found", "_carried"))
    return in_stretch.join(carried, [*names, "_stretch"], "left").withColumn("_found", found).select(*result)
