"""One row per key by an order: the newest version, the first delivery, the current record.

Done as a grouped ``max``/``min`` over a struct that starts with the order columns and carries the
wanted columns after them. That is a plain aggregation: Spark combines rows map-side before the
shuffle, so a key holding a third of all rows costs one buffer per task, not one giant task.
Spark sorts by key where the carried columns have no fixed width, such as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column], columns: Sequence[str],
                 latest: bool = True, count_as: str | None = None) -> DataFrame:
    """For each key keep the values of ``columns`` from the row with the greatest (``latest``) or
    smallest order; NULL order values sort first. Ties on the whole order fall to the greater or
    smaller ``columns`` values, so the result is deterministic.

    ``keys`` may be expressions with aliases. ``count_as`` adds the number of rows per key.
    """
    order = [o.alias(f"_o{i}") for i, o in enumerate(order_by)]
    payload = [F.col(f"`{c}`").alias(c) for c in columns]
    packed = F.struct(*order, *payload)
    pick = F.max(packed) if latest else F.min(packed)
    aggs = [pick.alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    key_names = [c for c in grouped.columns if c not in ("_pick", count_as)]
    out = [F.col(f"`{k}`") for k in key_names] + [F.col("_pick").getField(c).alias(c) for c in columns]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)


def merge_latest(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 columns: Sequence[str], sum_cols: Sequence[str] = ()) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` (same columns): per key the row with the greatest
    ``order_by`` wins, and ``sum_cols`` add up. Associative and commutative, so merging batches
    in any grouping gives the same table as one rebuild over all rows."""
    both = stored.unionByName(incoming)
    order = [F.col(f"`{o}`").alias(f"_o{i}") for i, o in enumerate(order_by)]
    payload = [F.col(f"`{c}`").alias(c) for c in columns]
    aggs = [F.max(F.struct(*order, *payload)).alias("_pick")]
    aggs += [F.sum(F.col(f"`{c}`")).alias(c) for c in sum_cols]
    grouped = both.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*aggs)
    out = [F.col(f"`{k}`") for k in keys]
    out += [F.col("_pick").getField(f"_o{i}").alias(o) for i, o in enumerate(order_by) if o not in columns]
    out += [F.col("_pick").getField(c).alias(c) for c in columns]
    out += [F.col(f"`{c}`").cast("bigint").alias(c) for c in sum_cols]
    return grouped.select(*out)
