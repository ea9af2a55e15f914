"""As-of joins against a plain search through all versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators.as_of import as_of_join
from sluice.plans.history import revenue_restatement

START = dt.datetime(2024, 1, 1)


def joined(spark, events, versions, **options):
    e = spark.createDataFrame(events, "id int, k string, at timestamp")
    v = spark.createDataFrame(versions, "k string, since timestamp, city string, n int")
    return as_of_join(e, v, ["k"], F.col("at"), F.col("since"), ["city", "n"], **options)


@pytest.mark.parametrize("at_same_time", [True, False])
@pytest.mark.parametrize("stretch", [{}, {"stretch_seconds": None}], ids=["by_day", "whole_keys"])
def test_each_event_gets_the_last_version_before_it(spark, at_same_time, stretch):
    rng = random.Random(5)

    def moment():
        return START + dt.timedelta(hours=rng.randrange(0, 24 * 40, 6))

    # One key holds most events; times often coincide; some keys and times are missing.
    events = [(i, rng.choice(["hot"] * 6 + ["a", "b", "never", None]), rng.choice([moment(), moment(), None]))
              for i in range(600)]
    versions = [(rng.choice(["hot", "a", "b", None]), rng.choice([moment(), moment(), None]), rng.choice(["X", "Y", None]), i)
                for i in range(80)]
    got = {r.id: (r.k, r["at"], r.city, r.n) for r in joined(spark, events, versions, at_same_time=at_same_time,
                                                             **stretch).collect()}
    assert len(got) == len(events)
    for i, k, at in events:
        before = [(since, city or "", n, city) for key, since, city, n in versions
                  if key is not None and key == k and since and at and (since < at or (at_same_time and since == at))]
        newest = max(before) if before else (None, None, None, None)
        assert got[i] == (k, at, newest[3], newest[2])


def test_without_versions_or_events(spark):
    assert [tuple(r) for r in joined(spark, [(1, "a", START)], []).collect()] == [(1, "a", START, None, None)]
    assert joined(spark, [], [("a", START, "X", 1)]).count() == 0


def test_restated_revenue_reads_each_order_once_per_day(spark):
    # Made-up orders: changes on the day itself, later, undated, of unknown status or without an order.
    headers = spark.createDataFrame([
        (1, "Placed", "2024-01-01T08:00:00Z", "a", 1), (1, "Cancelled", "2024-01-01T09:00:00Z", "a", 2),
        (1, "Shipped", "2024-01-01T09:00:00Z", "b", 1), (1, "Returned", "2024-01-02T00:00:00Z", "b", 2),
        (2, "Placed", None, "a", 3), (2, "??", "2024-01-01T10:00:00Z", "a", 4),
        (3, "Placed", "2024-01-03T00:00:00Z", "a", 5), (None, "Placed", "2024-01-01T08:00:00Z", "a", 6),
    ], "order_id long, order_status string, last_modified_date string, landing_file string, line_no long").selectExpr(
        "*", "last_modified_date AS order_date", "'7' AS customer_id", "'1.00' AS order_value")
    day, late = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 12)
    lines = spark.createDataFrame(
        [(10, 1, 1, day, day), (10, 1, 1, day, late), (11, 1, 2, day, late), (20, 2, 4, day, day), (30, 3, 8, day, day),
         (40, None, 16, day, day), (50, 2, 32, None, day), (60, 2, None, day, day)],
        "order_item_id long, order_id long, quantity int, created_at timestamp_ntz, received_at timestamp_ntz").selectExpr(
        "*", "CAST(1 AS DECIMAL(12, 2)) AS unit_price", "CAST(NULL AS DOUBLE) AS discount_pct")
    report = revenue_restatement(headers, lines)
    # Order 1 was shipped when the day ended and returned later; order 3 wasn't known yet.
    rows = {r.order_day: tuple(r)[1:] for r in report.collect()}
    assert rows == {dt.date(2024, 1, 1): (5.0, 12.0, 2, 2), None: (0.0, 32.0, 0, 1)}
    # Items by id, items and changes by order and day, both by order, current orders, and the days of the report.
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 6
