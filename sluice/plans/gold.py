"""The six gold layers, built from one state of the data and published together."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.customers import current_customers
from sluice.plans.items import FACT_COLUMNS, sold_items_fact
from sluice.plans.orders import current_orders
from sluice.plans.products import dim_categories, products_dimension
from sluice.plans.sales import current_saves
from sluice.session import use_utc, work_dir
from sluice.sources.layers import publish_together, read_layer
from sluice.sources.tables import read_table

SOURCES = ["shoppers", "product_categories", "catalog_products", "order_headers", "order_lines", "wishlist_entries"]


def gold_builders(tables: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """For each gold layer, a function that builds it from the opened tables."""
    return {
        "dim_categories": lambda: dim_categories(tables["product_categories"]),
        "dim_customers": lambda: current_customers(tables["shoppers"]),
        "dim_order_items": lambda: sold_items_fact(tables["order_headers"], tables["order_lines"]).select(*FACT_COLUMNS),
        "fact_orders": lambda: current_orders(tables["order_headers"]),
        "dim_products": lambda: products_dimension(tables["catalog_products"], tables["product_categories"]),
        "dim_wishlist": lambda: current_saves(tables["wishlist_entries"]),
    }


def publish_gold(spark: SparkSession, open_table: Callable[[str], DataFrame], folder: str) -> DataFrame:
    """Rebuild all gold layers below ``folder`` and publish them as one step; returns the rows of each.

    Every source table is opened once, before the first layer is built: Spark lists a table's files when it
    is opened, so files delivered meanwhile are in none of the layers. If a layer can't be built, all six stay
    as they were and the error names it.
    """
    use_utc(spark)
    builders = gold_builders({name: open_table(name) for name in SOURCES})
    publish_together(spark, folder, builders)
    rows = [(name, read_layer(spark, f"{folder.rstrip('/')}/{name}").count()) for name in builders]
    return spark.createDataFrame(rows, "gold_layer string, gold_rows bigint")


def publish_gold_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the gold layers of the delivered tables below a fresh work folder."""
    folder = f"{work_dir(spark, 'publish_gold_layers')}/gold"
    return publish_gold(spark, lambda name: read_table(spark, tables_dir, name), folder)
