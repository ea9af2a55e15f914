"""Order item feed jobs and reports (``order_lines``: items as delivered, repeats included).

Items arrive as an event feed: ``created_at`` is event time, ``received_at`` arrival time, and
about 2% of rows repeat an ``order_item_id`` (exact copies or later re-sends).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.checks import (
    check_chain, reject_counts, required, rule, unique_check,
)
from sluice.plans.datasets import order_items_spec
from sluice.plans.orders import current_orders, distinct_items, line_amount, order_headers
from sluice.plans.refine import refine
from sluice.session import use_utc, work_dir
from sluice.sources.layers import DatasetLayers, read_layer, write_layer
from sluice.sources.tables import read_table

ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "created_at",
                "received_at"]


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order item feed as delivered, repeats included."""
    return read_table(spark, tables_dir, "order_lines")


def delay_micros() -> Column:
    """received_at - created_at in microseconds (both event-time columns share one zone)."""
    return F.expr("timestampdiff(MICROSECOND, created_at, received_at)")


# --------------------------------------------------------------------------- checks


def silver_refine_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the item feed into the silver order_items layer; returns it as written."""
    layers = DatasetLayers.under(work_dir(spark, "silver_refine_order_items"), "order_items")
    refine(order_lines(spark, tables_dir), order_items_spec(), layers)
    return read_layer(spark, layers.path("silver"))


def reject_counts_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected items per check of the order items chain, plus the total."""
    tagged = check_chain(order_lines(spark, tables_dir), list(order_items_spec().checks))
    return reject_counts(tagged)


QUANTITY_REASON = "quantity out of range"


def with_line_amount(df: DataFrame) -> DataFrame:
    """A user cleansing step: the line amount of passing rows (NULL for rejected rows)."""
    return df.withColumn("line_amount", F.when(F.col("validation_reason").isNull(), line_amount()))


def custom_rules_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The required check, then a user rule (quantity between 1 and 100), then a user step that
    adds the line amount of passing rows; one row per input row."""
    checks = [
        required(["order_id", "product_id", "quantity", "unit_price"]),
        rule(~F.col("quantity").between(1, 100), QUANTITY_REASON, name="quantity_range"),
    ]
    tagged = check_chain(order_lines(spark, tables_dir), checks)
    return with_line_amount(tagged).select(
        "order_item_id", "received_at", "quantity", "unit_price", "discount_pct", "validation_reason", "line_amount"
    )


def unique_check_hot_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First item per (order_id, product_id) by arrival, id and creation time; the rest rejected.

    One product holds a tenth of the rows; the check pre-aggregates the winner per key before the
    shuffle, so that product's rows are never sorted in one task.
    """
    df = order_lines(spark, tables_dir)
    tagged = unique_check(df, ["order_id", "product_id"], ["received_at", "order_item_id", "created_at"])
    return tagged.select("order_item_id", "order_id", "product_id", "received_at", "validation_reason")


# --------------------------------------------------------------------------- feed reports


def repeated_item_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items delivered more than once: copies versus re-sends, and whether re-sends conflict.

    Rows conflict when they differ in a column other than received_at (NULLs equal); that is
    a min/max comparison of the rest of the row, so the whole report is one aggregation.
    """
    df = order_lines(spark, tables_dir)
    rest = F.struct(*[F.col(c) for c in ITEM_COLUMNS if c not in ("order_item_id", "received_at")])
    per = df.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("received_at").alias("distinct_arrivals"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(rest).alias("_lo"), F.max(rest).alias("_hi"),
    )
    return per.where(F.col("deliveries") >= 2).select(
        "order_item_id", F.col("deliveries").cast("bigint"), F.col("distinct_arrivals").cast("bigint"),
        (F.col("deliveries") - F.col("distinct_arrivals")).cast("bigint").alias("exact_copies"),
        "first_received_at", "last_received_at",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def late_arrivals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: items, late over 1 hour, late over 24 hours, early, largest delay."""
    df = order_lines(spark, tables_dir).withColumn("_delay", delay_micros())
    d = F.col("_delay")
    return df.groupBy(F.to_date("created_at").alias("event_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_if(d > HOUR_US).cast("bigint").alias("late_1h"),
        F.count_if(d > DAY_US).cast("bigint").alias("late_1d"),
        F.count_if(d < 0).cast("bigint").alias("early"),
        F.max(F.expr("_delay div 1000000")).cast("bigint").alias("max_delay_seconds"),
    )


# --------------------------------------------------------------------------- layers


def write_items_by_day(df: DataFrame, path: str) -> None:
    """Store refined items in one folder per event day, replacing only the days present.

    Rows are rebalanced on the day before writing, so each day is written by few tasks (few,
    large files); adaptive execution splits a day too large for one task and packs small ones.
    """
    (df.withColumn("event_day", F.to_date("created_at"))
       .hint("rebalance", "event_day")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("event_day").parquet(path))


def read_items_days(spark: SparkSession, path: str, days: list[str] | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read the day-partitioned layer; a day filter prunes folders at planning time. A layer that may be empty
    needs the ``schema`` of its rows."""
    reader = spark.read if schema is None else spark.read.schema(T.StructType([*schema.fields, T.StructField("event_day", T.DateType())]))
    df = reader.parquet(path)
    if days:
        df = df.where(F.col("event_day").isin([F.lit(d).cast("date") for d in days]))
    return df


def silver_order_items_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined items written one folder per event day, read back with their day."""
    tagged = check_chain(order_lines(spark, tables_dir), list(order_items_spec().checks))
    kept = tagged.where(F.col("validation_reason").isNull()).drop("validation_reason")
    path = f"{work_dir(spark, 'silver_order_items_by_day')}/silver/order_items_by_day"
    write_items_by_day(kept, path)
    return read_items_days(spark, path, schema=kept.schema).select(*ITEM_COLUMNS, "event_day")


# --------------------------------------------------------------------------- gold fact


def sold_items_fact(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct item of a known current order, with quantity >= 1 and a price."""
    items = distinct_items(lines).where((F.col("quantity") >= 1) & F.col("unit_price").isNotNull())
    orders = current_orders(headers).select("order_id", "customer_id", "order_status")
    return items.join(orders, "order_id").select(
        "order_item_id", "order_id", "product_id", "customer_id", "order_status",
        F.to_date("created_at").alias("order_day"), "quantity", "unit_price",
        line_amount().alias("line_amount"), "received_at", "created_at",
    )


FACT_COLUMNS = ["order_item_id", "order_id", "product_id", "customer_id", "order_status", "order_day", "quantity",
                "unit_price", "line_amount", "received_at"]


def fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold order item fact (one row per distinct item of a known order)."""
    use_utc(spark)
    return sold_items_fact(order_headers(spark, tables_dir), order_lines(spark, tables_dir)).select(*FACT_COLUMNS)


def fact_order_items_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold order item fact: replaced as a whole, returned as written."""
    path = f"{work_dir(spark, 'fact_order_items_gold')}/gold/fact_order_items"
    write_layer(fact_order_items(spark, tables_dir), path)
    return read_layer(spark, path)
