"""Streaming jobs over the order item feed: bronze ingest, deduplication, hourly product sales
and the late-data quarantine.

Deduplication keeps the ids already passed downstream as a seen-id table written per micro-batch
epoch, so a re-send is recognised however late it comes; within a micro-batch the earliest
delivery of an id wins. Everything runs as JVM-side aggregations and anti joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.datasets import ORDER_ITEM_SCHEMA
from sluice.operators.latest import pick_per_key
from sluice.plans.orders import line_amount
from sluice.streaming.runner import (
    file_stream, read_chosen_epochs, read_epochs, read_keys_before, run_until_done, write_epoch, write_keys,
)

DAY_US = 24 * 3_600_000_000
LATE_REASON = "late over 24h"
EARLY_REASON = "arrived before event"


def _delay_us() -> F.Column:
    return F.expr("timestampdiff(MICROSECOND, created_at, received_at)")


# --------------------------------------------------------------------------- bronze ingest


def ingest_items(spark: SparkSession, source: str, bronze: str, checkpoint: str, files_per_batch: int = 1,
                 stop_after_batches: int | None = None) -> None:
    """Land arriving item files in the bronze layer with ``source_file`` and ``batch_id`` (the
    micro-batch epoch); every delivered row once, repeats included."""
    stream = file_stream(spark, source, ORDER_ITEM_SCHEMA, files_per_batch).withColumn(
        "source_file", F.col("_metadata.file_path"))

    def land(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.withColumn("batch_id", F.lit(str(epoch_id))), bronze, epoch_id)

    run_until_done(lambda: stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint),
                   stop_after_batches)


def read_bronze_items(spark: SparkSession, bronze: str) -> DataFrame:
    """The item bronze layer written by :func:`ingest_items`."""
    return read_epochs(spark, bronze)


# --------------------------------------------------------------------------- deduplication


def new_first_deliveries(batch: DataFrame, seen_dir: str, epoch_id: int) -> DataFrame:
    """The first deliveries in a micro-batch of ids never seen in earlier batches.

    Within the batch the earliest delivery per id wins (a grouped minimum, combined map-side);
    ids recorded by earlier batches are removed with an anti join against the seen ids of the batch's hash buckets.
    """
    cols = [c for c in batch.columns if c != "order_item_id"]
    firsts = pick_per_key(batch, ["order_item_id"], [F.col("received_at")], cols, latest=False)
    return firsts.join(read_keys_before(batch, "order_item_id", seen_dir, epoch_id), "order_item_id", "left_anti")


def _record_firsts(batch: DataFrame, state: str, epoch_id: int) -> DataFrame:
    """Compute and persist this batch's new first deliveries and record their ids as seen."""
    new = new_first_deliveries(batch, state, epoch_id).persist()
    write_keys(new, "order_item_id", state, epoch_id)
    return new


def dedupe_items(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1,
                 stop_after_batches: int | None = None) -> None:
    """Pass each order_item_id downstream once: its first delivery, however late a re-send
    arrives. Output and seen ids are written per micro-batch epoch (replay-safe)."""
    stream = file_stream(spark, source, ORDER_ITEM_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        new = _record_firsts(batch, f"{out}/_seen", epoch_id)
        try:
            write_epoch(new, f"{out}/items", epoch_id)
        finally:
            new.unpersist()

    run_until_done(lambda: stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint),
                   stop_after_batches)


def read_deduped_items(spark: SparkSession, out: str) -> DataFrame:
    """First deliveries passed on by :func:`dedupe_items`."""
    return read_epochs(spark, f"{out}/items")


# --------------------------------------------------------------------------- hourly sales

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("product_id", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("items", T.LongType()),
])

#: How far each micro-batch got: its latest arrival and the latest window that its items fall into.
PROGRESS_SCHEMA = T.StructType([
    T.StructField("max_received", T.TimestampNTZType()), T.StructField("last_window", T.TimestampNTZType()),
    T.StructField("epoch", T.LongType()),
])


def _window_start() -> Column:
    return F.date_trunc("hour", "created_at").cast("timestamp_ntz")


def _window_end(start: str) -> Column:
    return F.col(start) + F.expr("INTERVAL 1 HOUR")


def hourly_sales(spark: SparkSession, source: str, out_root: str, checkpoint: str, files_per_batch: int = 1,
                 stop_after_batches: int | None = None, max_delay_hours: int = 24) -> None:
    """Hourly units and revenue per product by event time from first deliveries (deduplicated
    as in :func:`dedupe_items`).

    Items count when quantity >= 1, price and product are known and they arrived at most
    ``max_delay_hours`` after their event (early arrivals count); later items go to a late-data
    folder. Each micro-batch writes its partial sums per (hour, product). Items arrive in
    arrival-time order, so once the latest arrival seen is more than ``max_delay_hours`` past a
    window's end, no countable item can still fall into it: each micro-batch emits the totals of
    the windows that became final with it to ``closed``. :func:`hourly_sales_result` adds all
    partials up (the final result once the stream has ended).
    """
    limit = max_delay_hours * 3_600_000_000
    stream = file_stream(spark, source, ORDER_ITEM_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        firsts = _record_firsts(batch, f"{out_root}/_seen", epoch_id)
        delayed = firsts.withColumn("_delay", _delay_us())
        late = delayed.where(F.col("_delay") > limit).drop("_delay")
        counted = delayed.where(
            (F.col("_delay") <= limit) & (F.col("quantity") >= 1) & F.col("unit_price").isNotNull()
            & F.col("product_id").isNotNull())
        partial = counted.groupBy(_window_start().alias("window_start"), "product_id").agg(
            F.sum("quantity").cast("bigint").alias("units"), F.sum(line_amount()).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("items"))
        try:
            write_epoch(partial, f"{out_root}/partials", epoch_id)
            write_epoch(late, f"{out_root}/late", epoch_id)
            reached = batch.agg(F.max("received_at").alias("max_received"), F.max(_window_start()).alias("last_window"))
            write_epoch(reached, f"{out_root}/_progress", epoch_id)
            _emit_closed_windows(spark, out_root, epoch_id, max_delay_hours)
        finally:
            firsts.unpersist()

    run_until_done(lambda: stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint),
                   stop_after_batches)


def open_partials(spark: SparkSession, out_root: str, epoch_id: int, progress: DataFrame,
                  closed_until: Column | None) -> DataFrame:
    """The partial sums of this micro-batch and of the earlier ones that have windows ending after ``closed_until``.

    The others hold only windows that were emitted before, and their files aren't opened.
    """
    if closed_until is not None:
        # Progress written before ``last_window`` was kept has NULL there: such a micro-batch is read.
        progress = progress.where(F.col("last_window").isNull() | (_window_end("last_window") > closed_until)
                                  | (F.col("epoch") == epoch_id))
    epochs = [r["epoch"] for r in progress.select("epoch").collect()]
    return read_chosen_epochs(spark, f"{out_root}/partials", epochs)


def _emit_closed_windows(spark: SparkSession, out_root: str, epoch_id: int, max_delay_hours: int) -> None:
    """Write the totals of the windows that became final with this micro-batch."""
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out_root}/_progress").where(F.col("epoch") <= epoch_id)
    earlier, now = progress.agg(F.max(F.when(F.col("epoch") < epoch_id, F.col("max_received"))),
                                F.max("max_received")).collect()[0]
    if now is None:
        return
    lag = F.expr(f"INTERVAL {max_delay_hours} HOURS")
    closed_until = None if earlier is None else F.lit(earlier) - lag
    final = _window_end("window_start") <= F.lit(now) - lag
    if closed_until is not None:
        final = final & (_window_end("window_start") > closed_until)
    closed = open_partials(spark, out_root, epoch_id, progress, closed_until).where(final).groupBy(
        "window_start", "product_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("items").cast("bigint").alias("items"))
    write_epoch(closed, f"{out_root}/closed", epoch_id)


def read_closed_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Windows emitted as final while the stream ran (each exactly once)."""
    return read_epochs(spark, f"{out_root}/closed", HOURLY_SCHEMA)


def hourly_sales_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Hourly totals per product: the partial sums of all micro-batches added up."""
    partials = read_epochs(spark, f"{out_root}/partials", HOURLY_SCHEMA)
    return partials.groupBy("window_start", "product_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("items").cast("bigint").alias("items"))


# --------------------------------------------------------------------------- late quarantine


def late_item_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1,
                         stop_after_batches: int | None = None) -> None:
    """Append every delivered row that arrived over 24 hours late, or before its event, to a
    late-data layer (stateless; Spark's exactly-once file sink)."""
    stream = file_stream(spark, source, ORDER_ITEM_SCHEMA, files_per_batch).withColumn("_delay", _delay_us())
    reason = F.when(F.col("_delay") > DAY_US, F.lit(LATE_REASON)).when(F.col("_delay") < 0, F.lit(EARLY_REASON))
    flagged = stream.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "order_item_id", "created_at", "received_at",
        F.expr("_delay div 1000000").cast("bigint").alias("delay_seconds"), "reason")
    run_until_done(
        lambda: flagged.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint),
        stop_after_batches)

