"""Sales reports of the gold layer, built on the sold items of the order item fact.

Sold items are the fact's rows whose order is not Cancelled or Returned. Each report is a few
aggregations and joins; where a report would naively pair rows (saves with purchases, products
within orders) it is rewritten so the work stays linear or is pruned exactly first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.latest import pick_per_key
from sluice.operators.ranking import count_below, top_k_per_group
from sluice.plans.customers import current_customers, customer_key, shoppers
from sluice.plans.datasets import wishlist_spec
from sluice.plans.items import order_lines, sold_items_fact
from sluice.plans.orders import current_orders, order_headers
from sluice.plans.products import catalog, categories, category_tree, products_dimension
from sluice.plans.refine import refine
from sluice.session import use_utc, work_dir
from sluice.sources.layers import DatasetLayers, read_layer
from sluice.sources.tables import read_table

UNSOLD_STATUSES = ["Cancelled", "Returned"]
GUEST_ACCOUNT = "100000"


def sold_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the gold fact whose order is not Cancelled or Returned."""
    use_utc(spark)
    fact = sold_items_fact(order_headers(spark, tables_dir), order_lines(spark, tables_dir))
    return fact.where(~F.col("order_status").isin(UNSOLD_STATUSES))


def with_root_category(items: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add ``root_category``: the root name of the item's product, 'Uncategorized' if unknown."""
    dim = products_dimension(catalog(spark, tables_dir), categories(spark, tables_dir))
    roots = dim.select("product_id", "root_category_name")
    joined = items.join(roots, "product_id", "left")
    return joined.withColumn("root_category", F.coalesce(F.col("root_category_name"), F.lit("Uncategorized")))


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


# --------------------------------------------------------------------------- revenue reports


def daily_revenue_by_root_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and distinct orders of sold items per order day and root category."""
    items = with_root_category(sold_items(spark, tables_dir), spark, tables_dir)
    return items.groupBy("order_day", "root_category").agg(
        F.sum("line_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def product_revenue(items: DataFrame) -> DataFrame:
    """Revenue and units of sold items per product (items without a product left out)."""
    return items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("line_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )


def top_products_by_revenue(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` products by revenue (ties by product id), with their trimmed catalogue name."""
    ranked = product_revenue(sold_items(spark, tables_dir)).orderBy(F.col("revenue").desc(), "product_id").limit(top)
    names = catalog(spark, tables_dir).select("product_id", F.trim("product_name").alias("product_name"))
    order = Window.orderBy(F.col("revenue").desc(), "product_id")
    return ranked.join(names, "product_id", "left").select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "product_name", "revenue", "units"
    )


def top_products_per_category(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The best products by revenue within each root category; equal revenue, equal rank."""
    per = with_root_category(product_revenue(sold_items(spark, tables_dir)), spark, tables_dir).select(
        "root_category", "product_id", "revenue")
    ranked = top_k_per_group(per, ["root_category"], [F.col("revenue").desc()], top, with_ties=True,
                             salt=F.xxhash64("product_id"))
    return ranked.select("root_category", "product_id", "revenue", F.col("rank").cast("int"))


def brand_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month and unified brand (trimmed, upper-cased; 'UNKNOWN' when missing)."""
    brands = catalog(spark, tables_dir).select("product_id", F.upper(F.trim("brand")).alias("_brand"))
    per_product = sold_items(spark, tables_dir).groupBy(_month("order_day").alias("month"), "product_id").agg(
        F.sum("line_amount").alias("revenue"))
    per = per_product.join(brands, "product_id", "left").groupBy(
        "month", F.coalesce(F.col("_brand"), F.lit("UNKNOWN")).alias("brand")).agg(F.sum("revenue").alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.select("month", "brand", "revenue", (F.col("revenue") / month_total).alias("share"))


def guest_vs_registered_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and orders of the guest account, registered customers and unknown ids.

    Summed per month and customer before the join; an order has one customer, so its count stays exact.
    """
    keys = shoppers(spark, tables_dir).select(customer_key().alias("_key")).distinct()
    per = sold_items(spark, tables_dir).groupBy(_month("order_day").alias("month"), "customer_id").agg(
        F.sum("line_amount").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    joined = per.join(keys, per["customer_id"] == keys["_key"], "left")
    segment = (
        F.when(F.col("customer_id") == GUEST_ACCOUNT, "guest")
        .when(F.col("_key").isNotNull(), "registered").otherwise("unknown")
    )
    return joined.groupBy("month", segment.alias("segment")).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )


def category_rollup_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and items of every category including all its descendants.

    Items are first summed per product, then per product category, then each category's
    totals are credited to the category and each ancestor from the tree walk.
    """
    cats = categories(spark, tables_dir)
    products = catalog(spark, tables_dir).select("product_id", "category_id")
    per_product = sold_items(spark, tables_dir).groupBy("product_id").agg(
        F.sum("line_amount").alias("_rev"), F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_items"))
    per_cat = (
        per_product.join(products, "product_id")
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id").agg(
            F.sum("_rev").alias("_rev"), F.sum("_units").alias("_units"), F.sum("_items").alias("_items")
        )
    )
    ancestors = category_tree(cats).select(F.col("id").alias("category_id"),
                                           F.explode("ancestors").alias("ancestor"))
    credited = per_cat.join(ancestors, "category_id").groupBy("ancestor").agg(
        F.sum("_rev").alias("revenue"), F.sum("_units").alias("units"), F.sum("_items").alias("items")
    )
    return cats.select("category_id").join(credited, F.col("category_id") == F.col("ancestor"), "left").select(
        "category_id",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
    )


# --------------------------------------------------------------------------- customers


def lifetime_value(items: DataFrame) -> DataFrame:
    """Orders, revenue, first and last order day and average order value per customer."""
    per = items.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("line_amount").alias("revenue"),
        F.min("order_day").alias("first_order_day"),
        F.max("order_day").alias("last_order_day"),
    )
    return per.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value of every customer with sold items."""
    return lifetime_value(sold_items(spark, tables_dir))


RFM_AS_OF = "2025-12-31"


def customer_rfm_segments(spark: SparkSession, tables_dir: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles: 1 + floor(5 * worse / customers), where worse
    counts customers with a strictly worse value, so ties share a score. The counts come from
    exact global ranks built on a range-partitioned histogram (no single-task sort)."""
    clv = customer_lifetime_value(spark, tables_dir).select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order_day")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"),
    ).checkpoint()
    n = clv.count()
    ranked = count_below(clv, "recency_days", "_rw", descending=True)
    ranked = count_below(ranked, "frequency", "_fw")
    ranked = count_below(ranked, "monetary", "_mw")

    def score(c: str) -> Column:
        return (F.floor(F.col(c) * 5 / F.lit(max(n, 1))) + 1).cast("int")

    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_rw").alias("r_score"), score("_fw").alias("f_score"), score("_mw").alias("m_score"))


def dormant_customers(spark: SparkSession, tables_dir: str, quiet_days: int = 180) -> DataFrame:
    """Active registered customers with no sold item in the last ``quiet_days`` of the data."""
    items = sold_items(spark, tables_dir)
    reference = items.agg(F.max("order_day")).collect()[0][0]
    last = items.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_day").alias("last_order_day"))
    active = current_customers(shoppers(spark, tables_dir)).where(
        F.lower(F.col("is_active")).isin("true", "yes", "1", "y"))
    joined = active.select("customer_id", "email").join(last, "customer_id", "left")
    since = F.datediff(F.lit(reference).cast("date"), F.col("last_order_day")) if reference else F.lit(None)
    return joined.select("customer_id", "email", "last_order_day", since.cast("int").alias("days_since")).where(
        F.col("last_order_day").isNull() | (F.col("days_since") > quiet_days))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly signup cohorts and the share active (ordering) in each later month."""
    from sluice.functions.time import parse_timestamp

    use_utc(spark)
    signup = (
        shoppers(spark, tables_dir)
        .select(customer_key().alias("customer_id"), parse_timestamp("signup_datetime").alias("_s"))
        .groupBy("customer_id").agg(F.min("_s").alias("_s"))
        .where(F.col("_s").isNotNull())
        .select("customer_id", F.trunc(F.to_date("_s"), "month").alias("cohort_month"))
    )
    activity = (
        current_orders(order_headers(spark, tables_dir))
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("_m"))
        .distinct()
    )
    sizes = signup.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = F.months_between(F.col("_m"), F.col("cohort_month")).cast("int")
    active = (
        signup.join(activity, "customer_id")
        .withColumn("months_after", months_after)
        .where(F.col("months_after") >= 0)
        .groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", F.col("cohort_size").cast("bigint"), F.col("active").cast("bigint"),
        (F.col("active") / F.col("cohort_size")).alias("share"),
    )


def repeat_purchase_rate(spark: SparkSession, tables_dir: str, window_days: int = 90) -> DataFrame:
    """Share of customers ordering again within ``window_days`` of their first order.

    Only the two earliest different order times of each customer count. They are picked in two steps,
    so the orders of the shared guest account are ranked by many tasks.
    """
    use_utc(spark)
    orders = (
        current_orders(order_headers(spark, tables_dir))
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
               & (F.col("order_status") != "Cancelled"))
        .select("customer_id", "order_date").distinct()
    )
    earliest = top_k_per_group(orders, ["customer_id"], [F.col("order_date")], 2)
    limit_us = window_days * 24 * 3_600_000_000
    per = earliest.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"), F.min(F.when(F.col("rank") == 2, F.col("order_date"))).alias("_next")).withColumn(
        "_repeat", F.coalesce((F.unix_micros("_next") - F.unix_micros("_first")) <= limit_us, F.lit(False)))
    return per.groupBy(F.trunc(F.to_date("_first"), "month").alias("first_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if("_repeat").cast("bigint").alias("repeaters"),
    ).withColumn("rate", F.col("repeaters") / F.col("customers"))


# --------------------------------------------------------------------------- wishlist


def wishlist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved-product entries as delivered."""
    return read_table(spark, tables_dir, "wishlist_entries")


def silver_refine_wishlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine saved-product entries into the silver wishlist layer; returns it as written."""
    layers = DatasetLayers.under(work_dir(spark, "silver_refine_wishlist"), "wishlist")
    refine(wishlist_entries(spark, tables_dir), wishlist_spec(), layers)
    return read_layer(spark, layers.path("silver"))


def current_saves(df: DataFrame) -> DataFrame:
    """Per customer key and product: the latest entry (ties to the larger id), if still open."""
    picked = pick_per_key(
        df, [customer_key().alias("customer_id"), F.col("product_id")],
        [F.col("added_at"), F.col("wishlist_id")], ["wishlist_id", "added_at", "removed_at"], latest=True,
        count_as="saves",
    )
    return picked.where(F.col("removed_at").isNull()).select(
        "customer_id", "product_id", "wishlist_id", "added_at", F.col("saves").cast("bigint"))


def wishlist_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer has saved now (see :func:`current_saves`)."""
    return current_saves(wishlist_entries(spark, tables_dir))


def _epoch_micros(c: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', CAST({c} AS TIMESTAMP_NTZ))")


def wishlist_conversion(spark: SparkSession, tables_dir: str, window_days: int = 30) -> DataFrame:
    """Per product: saves, saves followed by a purchase of it by the same customer within
    ``window_days`` (inclusive), and the rate.

    Purchases are summarised per (customer, product, time bucket of ``window_days``) as their
    earliest and latest time. A save at time ``a`` in bucket ``b`` converts exactly when bucket
    ``b`` has a purchase at or after ``a`` (its latest time >= a) or bucket ``b + 1`` has one at
    or before ``a + window`` (its earliest time <= a + window). So each save meets at most two
    summary rows (shifted onto one bucket key, so it is a single join), however many purchases a
    popular pair has.
    """
    width = window_days * 24 * 3_600_000_000
    bought = (
        sold_items(spark, tables_dir)
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .withColumn("_t", _epoch_micros("created_at"))
        .groupBy(F.col("customer_id").alias("_c"), F.col("product_id").alias("_p"),
                 F.floor(F.col("_t") / width).alias("_b"))
        .agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    )
    saves = wishlist_entries(spark, tables_dir).select(
        "wishlist_id", customer_key().alias("_sc"), F.col("product_id").alias("_sp"),
        _epoch_micros("added_at").alias("_a"),
    ).withColumn("_sb", F.floor(F.col("_a") / width))
    # Each bucket summary also serves the bucket before it, so one join per save suffices.
    both = (
        bought.select("_c", "_p", "_b", F.col("_hi").alias("_hi_same"), F.lit(None).cast("long").alias("_lo_next"))
        .unionByName(bought.select("_c", "_p", (F.col("_b") - 1).alias("_b"),
                                   F.lit(None).cast("long").alias("_hi_same"), F.col("_lo").alias("_lo_next")))
        .groupBy("_c", "_p", "_b").agg(F.max("_hi_same").alias("_hi_same"), F.min("_lo_next").alias("_lo_next"))
    )
    j = saves.join(both, (saves["_sc"] == both["_c"]) & (saves["_sp"] == both["_p"]) & (saves["_sb"] == both["_b"]),
                   "left")
    converted = (F.col("_hi_same") >= F.col("_a")) | (F.col("_lo_next") <= F.col("_a") + width)
    return j.groupBy(F.col("_sp").alias("product_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("saves"),
        F.count_if(F.coalesce(converted, F.lit(False))).cast("bigint").alias("converted"),
    ).withColumn("rate", F.col("converted") / F.col("saves"))


# --------------------------------------------------------------------------- baskets


def co_purchase_pairs(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support.

    Exact pruning first: a pair can reach ``min_orders`` only if both products are in that many
    baskets, so baskets are cut to such products before they are paired within an order (the
    self-join on order id; adaptive execution splits an order with very many products).
    """
    baskets = (
        order_lines(spark, tables_dir)
        .where((F.col("quantity") >= 1) & F.col("product_id").isNotNull())
        .select("order_id", "product_id").distinct()
    ).checkpoint()
    n_baskets = baskets.select("order_id").distinct().count()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders_together"))
    return counted.where(F.col("orders_together") >= min_orders).withColumn(
        "support", F.col("orders_together") / F.lit(float(max(n_baskets, 1))))
