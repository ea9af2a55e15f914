"""Declared rules of the six e-commerce datasets: checks, cleansing steps and source schema.

A :class:`DatasetSpec` is plain data. The refine job reads it; nothing here touches Spark state.
Checks run before cleansing, so a key padded with spaces and its unpadded twin both pass the
unique check and only become equal in silver; callers who want cleaned keys trim first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

from sluice.functions.values import GENDER_VALUES, ORDER_STATUS_VALUES

# The 16 columns of the customer export, in delivered order, with their declared types.
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("address_type", T.StringType()),
    T.StructField("signup_datetime", T.TimestampType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("date_of_birth", T.TimestampType()),
    T.StructField("last_modified_date", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Order item feed as delivered in files.
ORDER_ITEM_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The other exports, in delivered column order. Prices stay text: they are parsed where they are used.
CATEGORY_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("parent_category_id", T.LongType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("last_modified_date", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("listing_date", T.TimestampType()),
    T.StructField("last_modified_date", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
])
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_value", T.StringType()),
    T.StructField("last_modified_date", T.TimestampType()),
])
WISHLIST_SCHEMA = T.StructType([
    T.StructField("wishlist_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("removed_at", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("note", T.StringType()),
])

CUSTOMER_DATES = ["signup_datetime", "date_of_birth", "last_modified_date"]


@dataclass(frozen=True)
class DatasetSpec:
    """Rules of one dataset.

    ``checks`` and ``steps`` are lists of declarative dicts (see :func:`check_from_dict` and
    :func:`step_from_dict`) or callables. ``max_bad_records_percent`` turns on the reject gate.
    """

    name: str
    bronze_table: str
    checks: Sequence[Mapping] = field(default_factory=tuple)
    steps: Sequence[Mapping] = field(default_factory=tuple)
    schema: T.StructType | None = None
    max_bad_records_percent: float | None = None
    sep: str = ","
    header: bool = True


def customers_spec(order_by: Sequence[str] = ("landing_file", "line_no"),
                   max_bad_records_percent: float | None = None) -> DatasetSpec:
    return DatasetSpec(
        name="customers",
        bronze_table="shoppers",
        checks=(
            {"type": "required", "columns": ["customer_id", "first_name", "email"]},
            {"type": "unique", "keys": ["customer_id"], "order_by": list(order_by)},
        ),
        steps=(
            {"type": "trim"},
            {"type": "email_normalizer", "column": "email"},
            {"type": "date_normalizer", "columns": CUSTOMER_DATES},
            {"type": "standardization", "mappings": {"gender": GENDER_VALUES}},
        ),
        schema=CUSTOMER_SCHEMA,
        max_bad_records_percent=max_bad_records_percent,
    )


def orders_spec() -> DatasetSpec:
    return DatasetSpec(
        name="orders",
        bronze_table="order_headers",
        checks=(
            {"type": "required", "columns": ["order_id", "customer_id", "order_status", "last_modified_date"]},
            {"type": "unique", "keys": ["order_id", "order_status", "last_modified_date"],
             "order_by": ["landing_file", "line_no"]},
        ),
        steps=(
            {"type": "trim"},
            {"type": "date_normalizer", "columns": ["order_date", "last_modified_date"]},
            {"type": "standardization", "mappings": {"order_status": ORDER_STATUS_VALUES}},
        ),
        schema=ORDER_SCHEMA,
    )


def order_items_spec() -> DatasetSpec:
    return DatasetSpec(
        name="order_items",
        bronze_table="order_lines",
        checks=(
            {"type": "required", "columns": ["order_id", "product_id", "quantity", "unit_price"]},
            {"type": "unique", "keys": ["order_item_id"], "order_by": ["received_at"]},
        ),
        steps=(),
        schema=ORDER_ITEM_SCHEMA,
    )


def products_spec() -> DatasetSpec:
    return DatasetSpec(
        name="products",
        bronze_table="catalog_products",
        checks=(
            {"type": "required", "columns": ["product_id", "product_name"]},
            {"type": "unique", "keys": ["product_id"], "order_by": ["product_name"]},
        ),
        steps=(
            {"type": "trim"},
            {"type": "date_normalizer", "columns": ["listing_date", "last_modified_date"]},
        ),
        schema=PRODUCT_SCHEMA,
    )


def categories_spec() -> DatasetSpec:
    return DatasetSpec(
        name="categories",
        bronze_table="product_categories",
        checks=(
            {"type": "required", "columns": ["category_id", "category_name"]},
            {"type": "unique", "keys": ["category_id"], "order_by": []},
        ),
        steps=(
            {"type": "trim"},
            {"type": "date_normalizer", "columns": ["created_date", "last_modified_date"]},
            {"type": "standardization", "mappings": {"is_active": {"true": "TRUE", "false": "FALSE"}}},
        ),
        schema=CATEGORY_SCHEMA,
    )


def wishlist_spec() -> DatasetSpec:
    return DatasetSpec(
        name="wishlist",
        bronze_table="wishlist_entries",
        checks=(
            {"type": "required", "columns": ["wishlist_id", "customer_id", "product_id"]},
            {"type": "unique", "keys": ["wishlist_id"], "order_by": []},
        ),
        steps=({"type": "trim", "columns": ["customer_id", "note"]},),
        schema=WISHLIST_SCHEMA,
    )


def all_specs() -> list[DatasetSpec]:
    """Every configured dataset, in refresh order."""
    return [customers_spec(), categories_spec(), products_spec(), orders_spec(), order_items_spec(),
            wishlist_spec()]


def delivered_spec(spec: DatasetSpec) -> DatasetSpec:
    """The dataset as its export files bring it: of repeated keys the first line by file and line stays.

    Value maps of columns that the schema already types are left out.
    """
    typed = {f.name for f in spec.schema.fields if not isinstance(f.dataType, T.StringType)}
    checks = [{**c, "order_by": ["source_file", "line_no"]} if c["type"] == "unique" else c for c in spec.checks]
    steps = [{**s, "mappings": {c: m for c, m in s["mappings"].items() if c not in typed}}
             if s["type"] == "standardization" else s for s in spec.steps]
    return replace(spec, checks=tuple(checks), steps=tuple(steps))
