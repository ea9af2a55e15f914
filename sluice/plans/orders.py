"""Order jobs and reports over the order change records (``order_headers``).

Every order has a first record (Placed) and later change records; the current record of an
order is its newest change by parsed last-modified time, ties to the later delivered line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import parse_decimal
from sluice.functions.time import parse_timestamp
from sluice.functions.values import ORDER_STATUS_VALUES, map_values
from sluice.operators.checks import required_check
from sluice.operators.cleanse import parse_timestamps, standardize_values
from sluice.operators.latest import pick_per_key
from sluice.operators.skew import own_shuffle
from sluice.plans.datasets import orders_spec
from sluice.plans.refine import refine
from sluice.session import use_utc, work_dir
from sluice.sources.layers import DatasetLayers, read_layer, write_layer
from sluice.sources.merged import UpsertRule, add_delta, compact, read_merged
from sluice.sources.tables import read_table

STATUSES = ["Placed", "Shipped", "Delivered", "Cancelled", "Returned"]


def order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order change records as delivered."""
    return read_table(spark, tables_dir, "order_headers")


def canonical_status(c: Column | str = "order_status") -> Column:
    """Canonical status, or NULL for unknown spellings (NULL included)."""
    return map_values(c, ORDER_STATUS_VALUES, keep_unmapped=False)


# --------------------------------------------------------------------------- operators on orders


def required_check_order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag rows missing customer_id, order_date or order_value; one row per input row."""
    tagged = required_check(order_headers(spark, tables_dir), ["customer_id", "order_date", "order_value"])
    return tagged.select("landing_file", "line_no", "order_id", "validation_reason")


def standardize_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status spellings mapped to canonical values, unmapped values kept as delivered."""
    df = standardize_values(order_headers(spark, tables_dir), {"order_status": ORDER_STATUS_VALUES})
    return df.select("landing_file", "line_no", "order_status")


def parse_timestamps_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order and last-modified dates of every change record as UTC timestamps."""
    use_utc(spark)
    df = parse_timestamps(order_headers(spark, tables_dir), ["order_date", "last_modified_date"])
    return df.select("landing_file", "line_no", "order_date", "last_modified_date")


def silver_refine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine order change records into the silver orders layer; returns it as written."""
    use_utc(spark)
    layers = DatasetLayers.under(work_dir(spark, "silver_refine_orders"), "orders")
    refine(order_headers(spark, tables_dir), orders_spec(), layers)
    return read_layer(spark, layers.path("silver"))


# --------------------------------------------------------------------------- current status

CURRENT_COLUMNS = ["order_id", "order_status", "order_date", "customer_id", "order_value", "modified_at",
                   "change_count"]


def _participating(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_status", canonical_status())
        .where(F.col("_status").isNotNull())
        .withColumn("modified_at", parse_timestamp("last_modified_date"))
    )


def _finish_current(picked: DataFrame) -> DataFrame:
    return picked.select(
        "order_id", F.col("_status").alias("order_status"),
        parse_timestamp("order_date").alias("order_date"),
        F.trim("customer_id").alias("customer_id"),
        parse_decimal("order_value", 14, 2).alias("order_value"),
        "modified_at", F.col("change_count").cast("bigint"),
        *[c for c in picked.columns if c.startswith("_tie_")],
    )


def current_orders(df: DataFrame, keep_tiebreak: bool = False) -> DataFrame:
    """One row per order with a known status: the newest change (NULL time oldest, ties to the
    larger (landing_file, line_no)); one partially aggregated shuffle on order_id."""
    live = _participating(df)
    payload = ["_status", "order_date", "customer_id", "order_value", "modified_at"]
    if keep_tiebreak:
        live = live.withColumn("_tie_file", F.col("landing_file")).withColumn("_tie_line", F.col("line_no"))
        payload += ["_tie_file", "_tie_line"]
    picked = pick_per_key(live, ["order_id"], [F.col("modified_at"), F.col("landing_file"), F.col("line_no")],
                          payload, latest=True, count_as="change_count")
    return _finish_current(picked)


def order_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold fact_orders layer: replaced as a whole, returned as written."""
    use_utc(spark)
    path = f"{work_dir(spark, 'order_current_status')}/gold/fact_orders"
    write_layer(current_orders(order_headers(spark, tables_dir)), path)
    return read_layer(spark, path)


# Upsert rule of the current-orders table: newest change wins, ties to the later delivered line.
ORDER_UPSERT = UpsertRule(keys=["order_id"], order=["modified_at", "_tie_file", "_tie_line"], sums=["change_count"])


def merge_order_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge one named batch of change records into the stored current-orders table (merge on
    read: the batch, reduced to one row per order, is committed as a delta). A batch already
    merged is skipped. Returns whether the batch was merged now."""
    return add_delta(current_orders(batch, keep_tiebreak=True), table, batch_id)


def silver_orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current-orders table from the files below the median file name, then merge the
    rest as a second batch (twice: the replay is skipped) and compact; the result equals a full
    rebuild."""
    use_utc(spark)
    df = order_headers(spark, tables_dir)
    files = df.select("landing_file").distinct()
    n = files.count()
    median = files.orderBy("landing_file").offset((n - 1) // 2).limit(1).collect()[0][0] if n else ""
    table = f"{work_dir(spark, 'silver_orders_upsert')}/silver/current_orders"
    merge_order_batch(spark, table, df.where(F.col("landing_file") < median), "first")
    compact(spark, table, ORDER_UPSERT)
    second = df.where(F.col("landing_file") >= median)
    merge_order_batch(spark, table, second, "second")
    merge_order_batch(spark, table, second, "second")
    compact(spark, table, ORDER_UPSERT)
    return read_merged(spark, table, ORDER_UPSERT).select(*CURRENT_COLUMNS)


# --------------------------------------------------------------------------- status reports


def _hours(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(3_600_000_000.0)


def order_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from Placed to Shipped and Shipped to Delivered, from each status's earliest change."""
    use_utc(spark)
    live = _participating(order_headers(spark, tables_dir)).where(F.col("modified_at").isNotNull())

    def first(status: str) -> Column:
        return F.min(F.when(F.col("_status") == status, F.col("modified_at")))

    per = live.groupBy("order_id").agg(
        first("Placed").alias("placed_at"), first("Shipped").alias("shipped_at"),
        first("Delivered").alias("delivered_at"),
    )
    return per.select(
        "order_id", "placed_at", "shipped_at", "delivered_at",
        _hours(F.col("placed_at"), F.col("shipped_at")).alias("hours_to_ship"),
        _hours(F.col("shipped_at"), F.col("delivered_at")).alias("hours_to_deliver"),
    )


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders reaching each status, per UTC month of the order's date (from its current
    record; NULL month when that date does not parse). Two aggregations, no join."""
    use_utc(spark)
    live = _participating(order_headers(spark, tables_dir))
    reached = [F.max(F.col("_status") == s).alias(s.lower()) for s in STATUSES]
    current = F.max(F.struct(F.col("modified_at"), F.col("landing_file"), F.col("line_no"), F.col("order_date")))
    per_order = live.groupBy("order_id").agg(current.alias("_cur"), *reached)
    month = F.trunc(F.to_date(parse_timestamp(F.col("_cur.order_date"))), "month").alias("order_month")
    return per_order.groupBy(month).agg(
        *[F.count_if(F.col(s.lower())).cast("bigint").alias(s.lower()) for s in STATUSES]
    )


# --------------------------------------------------------------------------- values


def distinct_items(order_lines: DataFrame) -> DataFrame:
    """One row per order_item_id: the earliest delivery (copies differ only in arrival time)."""
    cols = [c for c in order_lines.columns if c != "order_item_id"]
    return pick_per_key(order_lines, ["order_item_id"], [F.col("received_at")], cols, latest=False)


def line_amount(q: str = "quantity", p: str = "unit_price", d: str = "discount_pct") -> Column:
    """quantity * unit_price * (1 - discount_pct / 100), a missing discount read as 0."""
    return (F.col(q).cast("double") * F.col(p).cast("double")
            * (F.lit(1.0) - F.coalesce(F.col(d), F.lit(0.0)) / F.lit(100.0)))


def order_value_check(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per current order: reported value, sum of its distinct items' amounts and the gap."""
    orders = current_orders(headers).select("order_id", "customer_id", F.col("order_value").alias("reported_value"))
    items = (
        distinct_items(lines)
        .where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("_items_value"), F.count(F.lit(1)).alias("_item_count"))
    )
    joined = orders.join(items, "order_id", "left")
    items_value = F.coalesce(F.col("_items_value"), F.lit(0.0))
    return joined.select(
        "order_id", "customer_id", "reported_value",
        items_value.alias("items_value"),
        F.coalesce(F.col("_item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        (F.col("reported_value").cast("double") - items_value).alias("difference"),
    )


def order_value_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose reported value is unreadable or differs from their items by more than 1.00."""
    use_utc(spark)
    checked = order_value_check(order_headers(spark, tables_dir), read_table(spark, tables_dir, "order_lines"))
    return checked.where(F.col("reported_value").isNull() | (F.abs(F.col("difference")) > 1.0)).select(
        "order_id", "reported_value", "items_value", "item_count", "difference"
    )


ROBUST_Z = 3.5
MAD_SCALE = 1.4826


def _robust_z(x: Column, median: Column, mad: Column) -> Column:
    """(x - median) / (1.4826 * MAD); NULL when the spread is zero or unknown."""
    return F.when(mad > 0, (x - median) / (F.lit(MAD_SCALE) * mad))


def _median_mad(df: DataFrame, value: str, groups: list[str], prefix: str) -> DataFrame:
    """Approximate median and median absolute deviation of ``value`` per group (two mergeable
    quantile sketches, so a group with millions of rows is combined map-side)."""
    med = df.groupBy(*groups).agg(F.percentile_approx(value, 0.5, 1000).alias(f"{prefix}_med"),
                                  F.count(F.lit(1)).alias(f"{prefix}_n"))
    mad = df.join(own_shuffle(med), groups).groupBy(*groups).agg(
        F.percentile_approx(F.abs(F.col(value) - F.col(f"{prefix}_med")), 0.5, 1000).alias(f"{prefix}_mad"))
    return med.join(mad, groups)


def _overall_median_mad(df: DataFrame, value: str) -> tuple[float | None, float | None]:
    """Median and median absolute deviation over the whole table, as two numbers."""
    med = df.agg(F.percentile_approx(value, 0.5, 10000)).collect()[0][0]
    if med is None:
        return None, None
    mad = df.agg(F.percentile_approx(F.abs(F.col(value) - F.lit(med)), 0.5, 10000)).collect()[0][0]
    return med, mad


def order_value_anomalies(spark: SparkSession, tables_dir: str, prior_orders: int = 5) -> DataFrame:
    """Orders whose reported value is unusual for their customer or their items, with reasons.

    Signals per current order (robust z-scores on log values: distance from the median in units
    of the median absolute deviation, so a few extreme orders do not hide each other):

    * ``unreadable value`` / ``negative value`` / ``no items``: the value cannot be read, is
      below zero, or the order has no readable item although it reports a value;
    * ``unusual for customer``: |z| > 3.5 against the customer's own orders ; their median
      and spread are blended with those of all orders, which weigh as much as ``prior_orders`` orders,
      so a customer's few first orders are judged mostly by what is usual for everyone;
    * ``unusual for all orders``: |z| > 3.5 against every order's value;
    * ``unusual for its items``: |z| > 3.5 for the ratio of reported value to item value.

    ``score`` counts the signals; only orders with at least one are returned.
    """
    use_utc(spark)
    checked = order_value_check(order_headers(spark, tables_dir), read_table(spark, tables_dir, "order_lines"))
    value = F.col("reported_value").cast("double")
    logs = checked.withColumn("_lv", F.when(value > 0, F.log(value))).withColumn(
        "_lr", F.when((value > 0) & (F.col("items_value") > 0), F.log(value / F.col("items_value"))))

    positive = logs.where(F.col("_lv").isNotNull())
    per_customer = _median_mad(positive.where(F.col("customer_id").isNotNull()), "_lv", ["customer_id"], "_c")
    g_med, g_mad = _overall_median_mad(positive, "_lv")
    r_med, r_mad = _overall_median_mad(logs.where(F.col("_lr").isNotNull()), "_lr")
    scored = logs.join(own_shuffle(per_customer), "customer_id", "left")

    def blended(own: str, overall: float | None) -> Column:
        return (F.col("_c_n") * F.col(own) + prior_orders * F.lit(overall)) / (F.col("_c_n") + prior_orders)

    z_customer = _robust_z(F.col("_lv"), blended("_c_med", g_med), blended("_c_mad", g_mad))
    z_all = _robust_z(F.col("_lv"), F.lit(g_med), F.lit(g_mad))
    z_items = _robust_z(F.col("_lr"), F.lit(r_med), F.lit(r_mad))
    reasons = F.filter(F.array(
        F.when(F.col("reported_value").isNull(), F.lit("unreadable value")),
        F.when(value < 0, F.lit("negative value")),
        F.when((value > 0) & (F.col("item_count") == 0), F.lit("no items")),
        F.when(F.abs(z_customer) > ROBUST_Z, F.lit("unusual for customer")),
        F.when(F.abs(z_all) > ROBUST_Z, F.lit("unusual for all orders")),
        F.when(F.abs(z_items) > ROBUST_Z, F.lit("unusual for its items")),
    ), lambda x: x.isNotNull())
    return scored.select(
        "order_id", "customer_id", "reported_value", "items_value", "item_count",
        F.exp(F.col("_c_med")).alias("customer_median"),
        z_customer.alias("customer_z"), z_items.alias("items_z"),
        F.size(reasons).alias("score"), F.array_join(reasons, "; ").alias("reasons"),
    ).where(F.col("score") > 0)
