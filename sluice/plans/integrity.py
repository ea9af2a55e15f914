"""Referential integrity across the datasets: references that point nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table


def _dangling(refs: DataFrame, targets: DataFrame, kind: str) -> DataFrame:
    """Count rows per reference value that has no target (anti join; NULL references skipped)."""
    counted = refs.where(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("ref_count"))
    missing = counted.join(targets.select(F.col("key").alias("ref")).distinct(), "ref", "left_anti")
    return missing.select(F.lit(kind).alias("kind"), F.col("ref").cast("string").alias("ref_value"),
                          F.col("ref_count").cast("bigint"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of unknown orders, orders of unknown customers, products of unknown categories and
    items of unknown products; one row per distinct dangling value with its row count.

    References are counted per value first (combined map-side), so the anti joins see one row
    per distinct value however often it repeats.
    """
    lines = read_table(spark, tables_dir, "order_lines")
    headers = read_table(spark, tables_dir, "order_headers")
    shoppers = read_table(spark, tables_dir, "shoppers")
    products = read_table(spark, tables_dir, "catalog_products")
    cats = read_table(spark, tables_dir, "product_categories")
    parts = [
        _dangling(lines.select(F.col("order_id").alias("ref")), headers.select(F.col("order_id").alias("key")),
                  "item_order"),
        _dangling(headers.select(F.trim("customer_id").alias("ref")),
                  shoppers.select(F.trim("customer_id").alias("key")), "order_customer"),
        _dangling(products.select(F.col("category_id").alias("ref")),
                  cats.select(F.col("category_id").alias("key")), "product_category"),
        _dangling(lines.select(F.col("product_id").alias("ref")),
                  products.select(F.col("product_id").alias("key")), "item_product"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
