"""Ranking operators that stay distributed when one group is huge.

* :func:`top_k_per_group` - the first ``k`` rows per group (exactly ``k``, or ``rank <= k`` with
  ties). First a local top-k per (group, salt bucket), then the final ranking over the few
  survivors, so a group holding a third of the rows is sorted by many tasks, not one.
* :func:`count_below` - for every row, how many rows have a strictly smaller value over the whole
  table (an exact global rank), from a histogram of distinct values and a range-partitioned
  running sum; no single task sees all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir


def _salt_buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), 1)


def top_k_per_group(df: DataFrame, groups: Sequence[Column | str], order: Sequence[Column], k: int,
                    with_ties: bool = False, rank_col: str = "rank", salt: Column | None = None,
                    buckets: int | None = None) -> DataFrame:
    """Rows with rank ``<= k`` within each group, with the rank in ``rank_col``.

    ``order`` is a list of sort expressions (``F.col("x").desc()`` and so on). Without ties the
    order should be total (append a unique column) so exactly ``k`` rows are kept per group;
    with ties, ``rank`` is 1 + the number of rows ordered strictly before.

    Any row of the final top ``k`` is in the local top ``k`` of its salt bucket, so the two-step
    plan is exact. ``salt`` defaults to a hash of all columns.
    """
    n = _salt_buckets(df, buckets)
    salt_expr = salt if salt is not None else F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    rank_fn = F.rank if with_ties else F.row_number
    salted = df.withColumn("_tk_salt", F.pmod(salt_expr, F.lit(n)))
    local = Window.partitionBy(*groups, F.col("_tk_salt")).orderBy(*order)
    survivors = salted.withColumn("_tk_local", rank_fn().over(local)).where(F.col("_tk_local") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    ranked = survivors.withColumn(rank_col, rank_fn().over(final)).where(F.col(rank_col) <= k)
    return ranked.drop("_tk_salt", "_tk_local")


def count_below(df: DataFrame, value: str, out_col: str, descending: bool = False) -> DataFrame:
    """Add ``out_col``: the number of rows whose ``value`` is strictly smaller (strictly greater
    with ``descending``). NULL values get NULL and are not counted.

    Distinct values are counted with a partial aggregation, sorted by range partitioning, and a
    running sum over them is built from per-partition totals; the counts are joined back.
    """
    spark = df.sparkSession
    v = F.col(f"`{value}`")
    hist = df.where(v.isNotNull()).groupBy(v.alias("_cb_v")).agg(F.count(F.lit(1)).alias("_cb_n"))
    key = F.col("_cb_v").desc() if descending else F.col("_cb_v").asc()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    # Checkpointed so both uses below see the same range boundaries and partition ids, even when
    # a task is recomputed (range boundaries come from sampling the input).
    checkpoint_dir(spark)
    ranged = hist.repartitionByRange(parts, key).withColumn("_cb_p", F.spark_partition_id()).checkpoint()
    # Totals per range partition: at most `parts` rows, the only data that crosses partitions.
    totals = ranged.groupBy("_cb_p").agg(F.sum("_cb_n").alias("_cb_tot"))
    before = Window.orderBy("_cb_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_cb_off", F.coalesce(F.sum("_cb_tot").over(before), F.lit(0))).drop("_cb_tot")
    within = Window.partitionBy("_cb_p").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_cb_local", F.coalesce(F.sum("_cb_n").over(within), F.lit(0)))
    counts = local.join(F.broadcast(offsets), "_cb_p").select(
        F.col("_cb_v"), (F.col("_cb_off") + F.col("_cb_local")).cast("bigint").alias(out_col)
    )
    return df.join(counts, v.eqNullSafe(F.col("_cb_v")), "left").drop("_cb_v")
