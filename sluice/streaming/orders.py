"""Change-data-capture merge of the order change stream into the current-orders table.

Each micro-batch is reduced to one row per order with the rule of the current-status table
(newest parsed change wins, ties to the later delivered line; change counts add up) and
committed as a delta named after its epoch; a replayed micro-batch finds its delta committed and
changes nothing. The table is merge-on-read (:mod:`sluice.sources.merged`): readers fold the
base with newer deltas, and every ``compact_every`` deltas are folded into a new base, so a batch
costs work in proportion to its own size. Late records with older times never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.plans.orders import CURRENT_COLUMNS, ORDER_UPSERT, current_orders
from sluice.sources.merged import add_delta, compact, pending_deltas, read_merged
from sluice.streaming.runner import file_stream, run_until_done


def merge_order_epoch(spark: SparkSession, table: str, batch: DataFrame, epoch_id: int,
                      compact_every: int = 4) -> bool:
    """Commit one micro-batch as a delta (skipped when already committed); compact when due."""
    merged = add_delta(current_orders(batch, keep_tiebreak=True), table, f"epoch-{epoch_id:012d}")
    if pending_deltas(spark, table) >= compact_every:
        compact(spark, table, ORDER_UPSERT)
    return merged


def merge_order_stream(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                       files_per_batch: int = 1, stop_after_batches: int | None = None,
                       compact_every: int = 4) -> None:
    """Merge every arriving file of order change records into the current-orders table."""
    stream = file_stream(spark, source, schema, files_per_batch)
    run_until_done(
        lambda: stream.writeStream.foreachBatch(
            lambda b, e: merge_order_epoch(spark, table, b, e, compact_every))
        .option("checkpointLocation", checkpoint),
        stop_after_batches)


def current_orders_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-orders table as of the last merged micro-batch."""
    view = read_merged(spark, table, ORDER_UPSERT)
    if view is None:
        raise FileNotFoundError(f"no order changes merged into {table}")
    return view.select(*CURRENT_COLUMNS)
