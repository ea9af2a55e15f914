"""Incremental refinement of customer rows as delivery files arrive.

The required check is per row; the unique check spans every file seen so far. Each micro-batch
runs the batch checks (required, then the first passing row per exact customer id by
(landing_file, line_no)); a kept row whose id was accepted by an earlier micro-batch becomes a
duplicate instead. Accepted ids are recorded per micro-batch epoch and hash bucket, and kept rows (cleansed),
rejects (raw, with reason) and counts per delivery day are written to that epoch's folders, so a
batch replayed after a restart reads the same earlier state and rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.checks import duplicate_reason, required_check, unique_check
from sluice.operators.cleanse import cleanse_chain
from sluice.plans.datasets import customers_spec
from sluice.streaming.runner import file_stream, read_epochs, repeated_keys, run_until_done, write_epoch, write_keys

DUPLICATE_REASON = duplicate_reason(["customer_id"])
REQUIRED_COLUMNS = ["customer_id", "first_name", "email"]
ORDER = ["landing_file", "line_no"]


def tag_customer_batch(batch: DataFrame, repeated: DataFrame) -> DataFrame:
    """One micro-batch with ``validation_reason`` set as if all earlier batches came first.

    ``repeated`` holds the customer ids of the batch that earlier batches have accepted.
    """
    tagged = required_check(batch, REQUIRED_COLUMNS)
    tagged = unique_check(tagged, ["customer_id"], ORDER, row_id=ORDER)
    earlier = repeated.withColumnRenamed("customer_id", "_accepted")
    joined = tagged.join(earlier, tagged["customer_id"] == earlier["_accepted"], "left")
    reason = F.col("validation_reason")
    return joined.withColumn(
        "validation_reason",
        F.when(reason.isNull() & F.col("_accepted").isNotNull(), F.lit(DUPLICATE_REASON)).otherwise(reason),
    ).drop("_accepted")


def delivery_day(c: str = "landing_file") -> F.Column:
    """The yyyyMMdd date after 'customers_' in a delivery file name; NULL if there is none."""
    return F.to_date(F.try_to_timestamp(F.regexp_extract(F.col(c), r"customers_([0-9]{8})", 1), F.lit("yyyyMMdd")))


def refine_customer_stream(spark: SparkSession, source: str, schema: T.StructType, out_root: str,
                           checkpoint: str, files_per_batch: int = 1, stop_after_batches: int | None = None) -> None:
    """Refine customer rows file by file as they arrive (checks across all files so far)."""
    stream = file_stream(spark, source, schema, files_per_batch)
    steps = list(customers_spec().steps)

    def apply(raw: DataFrame, epoch_id: int) -> None:
        repeated = repeated_keys(raw, "customer_id", f"{out_root}/_accepted", epoch_id)
        batch = tag_customer_batch(raw, repeated).persist()
        try:
            write_keys(batch.where(F.col("validation_reason").isNull()), "customer_id", f"{out_root}/_accepted", epoch_id)
            kept = cleanse_chain(batch.where(F.col("validation_reason").isNull()).drop("validation_reason"), steps)
            write_epoch(kept, f"{out_root}/silver", epoch_id)
            write_epoch(batch.where(F.col("validation_reason").isNotNull()), f"{out_root}/quarantine", epoch_id)
            counts = batch.groupBy(delivery_day().alias("delivery_day"), "validation_reason").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"))
            write_epoch(counts, f"{out_root}/counts", epoch_id)
        finally:
            batch.unpersist()
            repeated.unpersist()

    run_until_done(lambda: stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint),
                   stop_after_batches)


def stream_silver(spark: SparkSession, out_root: str) -> DataFrame:
    """Kept, cleansed customer rows of every micro-batch so far."""
    return read_epochs(spark, f"{out_root}/silver")


def stream_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Rejected customer rows of every micro-batch so far, with reasons."""
    return read_epochs(spark, f"{out_root}/quarantine")


def stream_reject_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Rejected rows per (delivery day, reason) with the day's input rows, over all batches."""
    counts = read_epochs(spark, f"{out_root}/counts")
    per_day = counts.groupBy(F.col("delivery_day").alias("_day")).agg(F.sum("rows").cast("bigint").alias("input_rows"))
    rejects = counts.where(F.col("validation_reason").isNotNull()).groupBy("delivery_day", "validation_reason").agg(
        F.sum("rows").cast("bigint").alias("rejected_rows"))
    return rejects.join(per_day, F.col("delivery_day").eqNullSafe(F.col("_day"))).select("delivery_day", "validation_reason", "rejected_rows",
                                                         "input_rows")

