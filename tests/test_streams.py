"""The hourly sales stream, micro-batch by micro-batch."""

import datetime as dt
import os
from decimal import Decimal

from sluice.plans.datasets import ORDER_ITEM_SCHEMA
from sluice.streaming.items import hourly_sales, hourly_sales_result, read_closed_windows


def test_sales_windows_are_closed_without_reading_old_micro_batches(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "checkpoint"))
    os.makedirs(feed)

    def deliver(day: int) -> None:
        """One file a day: a sale, a copy of the first day's sale, and items that don't count."""
        made, came = dt.datetime(2024, 1, day, 10), dt.datetime(2024, 1, day, 10, 5)
        rows = [(day, 1, 7, 2, Decimal(3), None, made, came),
                (1, 1, 7, 2, Decimal(3), None, dt.datetime(2024, 1, 1, 10), came + dt.timedelta(minutes=1)),
                (100 + day, 1, None, 2, Decimal(3), None, made, came), (200 + day, 1, 7, None, Decimal(3), None, made, came),
                (300 + day, 1, 7, 2, Decimal(3), None, None, came), (400 + day, 1, 7, 2, Decimal(3), None, made, None)]
        folder = str(tmp_path / f"day{day}")
        spark.createDataFrame(rows, ORDER_ITEM_SCHEMA).coalesce(1).write.parquet(folder)
        part = next(n for n in os.listdir(folder) if n.endswith(".parquet"))
        os.link(f"{folder}/{part}", f"{feed}/day{day}.parquet")
        os.utime(f"{feed}/day{day}.parquet", (1_600_000_000 + day, 1_600_000_000 + day))

    for day in (1, 2, 3):
        deliver(day)
    hourly_sales(spark, feed, out, checkpoint)
    sales = {r.window_start.day: (r.product_id, r.units, r.revenue, r["items"]) for r in hourly_sales_result(spark, out).collect()}
    assert sales == {day: (7, 2, 6.0, 1) for day in (1, 2, 3)}

    # The first day's window is closed by now. Its sums are made unreadable for this test, so reading them would fail.
    first = f"{out}/partials/epoch={0:012d}"
    for name in os.listdir(first):
        if name.endswith(".parquet"):
            with open(f"{first}/{name}", "w") as file:
                file.write("made unreadable for this test")
    deliver(4)
    hourly_sales(spark, feed, out, checkpoint)
    closed = sorted((r.window_start, r.product_id, r.units, r.revenue, r["items"]) for r in read_closed_windows(spark, out).collect())
    assert closed == [(dt.datetime(2024, 1, day, 10), 7, 2, 6.0, 1) for day in (1, 2)]
