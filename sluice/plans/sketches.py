"""Approximate reports: distinct counts, quantiles and heavy hitters from mergeable sketches.

Each estimate is a Spark aggregate whose partial state is small and merges across tasks
(HyperLogLog++ for distinct counts, a Greenwald-Khanna summary for quantiles, frequent-item counters), so the cost is
one scan and a shuffle of sketches, independent of how many rows one group holds.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import parse_timestamp, utc_date
from sluice.plans.items import order_lines
from sluice.plans.orders import distinct_items, order_headers
from sluice.plans.sales import sold_items, with_root_category

# Relative standard deviation of the distinct-count sketches: about 1% per day, and 3% per product, of
# which there are many.
DISTINCT_RSD = 0.01
PRODUCT_RSD = 0.03
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers of every sold product (HyperLogLog++ per product).

    Rows are dealt by product first, so that a task holds the sketches of its own products only. Otherwise
    every task would hold one of nearly every product.
    """
    items = sold_items(spark, tables_dir).where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
    return items.select("product_id", "customer_id").repartition("product_id").groupBy("product_id").agg(
        F.greatest(F.approx_count_distinct("customer_id", PRODUCT_RSD), F.lit(1)).cast("bigint")
        .alias("buyers_estimate"))


def approx_daily_active_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per UTC order day."""
    day = utc_date(parse_timestamp("order_date"))
    rows = order_headers(spark, tables_dir).select(day.alias("order_day"), F.trim("customer_id").alias("_c"))
    rows = rows.where(F.col("order_day").isNotNull() & F.col("_c").isNotNull())
    return rows.groupBy("order_day").agg(
        F.approx_count_distinct("_c", DISTINCT_RSD).cast("bigint").alias("buyers_estimate"))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 unit price of distinct items per root category."""
    items = distinct_items(order_lines(spark, tables_dir)).where(F.col("unit_price").isNotNull())
    items = with_root_category(items, spark, tables_dir)
    qs = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = items.groupBy("root_category").agg(F.count(F.lit(1)).cast("bigint").alias("items"), qs.alias("_q"))
    return per.select(
        "root_category", "items",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values appearing on at least ``min_share`` of all rows (NULL is not a value).

    One pass over the rows with a bounded number of counters per task, which merge into one sketch.
    A count is off by at most a fiftieth of ``min_share`` of all rows, and values are returned from
    19/20 of ``min_share`` on: none above ``min_share`` is missed, and none below 9/10 of it returned.
    """
    # A sketch that tracks m items is off by at most 3.5 * 3/4 / m of the rows.
    tracked = ceil(50 * 3.5 * 0.75 / min_share)
    most = min(ceil(1 / (0.9 * min_share)) + 1, tracked)  # no more values can be that frequent; one may be NULL
    summary = df.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"))
    found = summary.select("total", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= 0.95 * min_share * F.col("total"))).select(
        F.col("item").alias(column), F.col("count").alias("count_estimate"), (F.col("count") / F.col("total")).alias("share_estimate"))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least 1% of all item rows, with their counts and shares."""
    return heavy_hitters(order_lines(spark, tables_dir), "product_id", 0.01)
