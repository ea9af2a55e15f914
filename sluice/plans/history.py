"""Sales reports that look back: what was true, or what was known, at the time of a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import parse_timestamp
from sluice.operators.as_of import as_of_join
from sluice.operators.latest import pick_per_key
from sluice.plans.customers import customer_history, shoppers
from sluice.plans.items import order_lines
from sluice.plans.orders import canonical_status, current_orders, distinct_items, line_amount, order_headers
from sluice.plans.sales import UNSOLD_STATUSES, sold_items
from sluice.session import use_utc


def sales_by_city_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and orders by the city where the customer lived when buying.

    The city is NULL if the item has no customer, the customer has no version at that time, or the version
    has no city.
    """
    use_utc(spark)
    items = sold_items(spark, tables_dir).select(
        "customer_id", "order_id", "line_amount", F.trunc("order_day", "month").alias("month"), "created_at")
    versions = customer_history(shoppers(spark, tables_dir)).select("customer_id", "valid_from", "city")
    placed = as_of_join(items, versions, ["customer_id"], F.col("created_at").cast("timestamp"), F.col("valid_from"), ["city"])
    city = F.nullif(F.trim("city"), F.lit("")).alias("city")
    return placed.groupBy("month", city).agg(
        F.sum("line_amount").alias("revenue"), F.count_distinct("order_id").alias("orders"))


def revenue_restatement(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each day's revenue and items as known when the day ended, and as known now.

    Known at the end of a day are the items that had arrived by then, and the order changes dated before that
    moment or not at all. Items are first summed per order and day, once for each view. An order's status at
    the end of the day comes from an as-of join with the last change of each day. So both sides of that join have
    one row per order and day, however many items or changes an order has.
    """
    day_end = F.date_add("order_day", 1).cast("timestamp")
    items = (
        distinct_items(lines).where((F.col("quantity") >= 1) & F.col("unit_price").isNotNull())
        .withColumn("order_day", F.to_date("created_at")).withColumn("_amount", line_amount())
    )
    arrived = F.col("received_at").cast("timestamp") < day_end
    per_order = items.groupBy("order_id", "order_day").agg(
        F.sum("_amount").alias("final_revenue"), F.count(F.lit(1)).alias("final_items"),
        F.sum(F.when(arrived, F.col("_amount"))).alias("first_revenue"), F.count_if(arrived).alias("first_items"))

    changes = headers.select(
        "order_id", "landing_file", "line_no", canonical_status().alias("known_status"),
        F.coalesce(parse_timestamp("last_modified_date"), F.lit("0001-01-01").cast("timestamp")).alias("_changed"),
    ).where(F.col("known_status").isNotNull())
    last_of_day = pick_per_key(changes, ["order_id", F.to_date("_changed").alias("_day")], [F.col("_changed")],
                               ["landing_file", "line_no", "known_status", "_changed"])
    known = as_of_join(per_order, last_of_day, ["order_id"], day_end, F.col("_changed"), ["known_status"],
                       at_same_time=False, stretch_seconds=None)
    now = current_orders(headers).select("order_id", "order_status")

    def sold(status: str):
        return F.col(status).isNotNull() & ~F.col(status).isin(UNSOLD_STATUSES)

    first, final = sold("known_status") & (F.col("first_items") > 0), sold("order_status")
    return known.join(now, "order_id", "left").where(first | final).groupBy("order_day").agg(
        F.coalesce(F.sum(F.when(first, F.col("first_revenue"))), F.lit(0.0)).alias("first_revenue"),
        F.coalesce(F.sum(F.when(final, F.col("final_revenue"))), F.lit(0.0)).alias("final_revenue"),
        F.coalesce(F.sum(F.when(first, F.col("first_items"))), F.lit(0)).alias("first_items"),
        F.coalesce(F.sum(F.when(final, F.col("final_items"))), F.lit(0)).alias("final_items"))


def revenue_restatement_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue as known at its end and as known now (see :func:`revenue_restatement`)."""
    use_utc(spark)
    return revenue_restatement(order_headers(spark, tables_dir), order_lines(spark, tables_dir))
