"""One query per building block, each run over a whole delivered table, so every operator can
be exercised and timed on its own: scans and layers, lineage, each cleansing step, each check,
the check and step chains, and reject counts. The customer rows (``shoppers``) carry the dirt the
operators exist for: padding, mixed case, several date shapes, blanks and repeated ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.values import GENDER_VALUES
from sluice.operators.checks import check_chain, reject_counts, required_check, unique_check
from sluice.operators.cleanse import (
    cleanse_chain, normalize_email, parse_timestamps, standardize_values, trim_strings,
)
from sluice.plans.datasets import CUSTOMER_DATES, customers_spec
from sluice.session import use_utc, work_dir
from sluice.sources.layers import DatasetLayers, layer_overwrite, layer_scan
from sluice.sources.lineage import lineage_columns
from sluice.sources.tables import read_table

# Fixed lineage values, so runs of the lineage query are comparable.
LINEAGE_BATCH_ID = "batch-0001"
LINEAGE_LOADED_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers")


def shoppers_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string column of the customer rows without U+0020 padding."""
    return trim_strings(_shoppers(spark, tables_dir))


def shoppers_email_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer rows with the email trimmed and lower-cased, other columns untouched."""
    return normalize_email(_shoppers(spark, tables_dir), "email")


def shoppers_dates_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer rows with signup, birth and last-modified dates as UTC timestamps."""
    use_utc(spark)
    return parse_timestamps(_shoppers(spark, tables_dir), CUSTOMER_DATES)


def shoppers_gender_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer rows with gender spellings mapped to Male and Female, others kept."""
    return standardize_values(_shoppers(spark, tables_dir), {"gender": GENDER_VALUES})


def shoppers_cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer rows after the declared cleansing chain of the customers dataset."""
    use_utc(spark)
    return cleanse_chain(_shoppers(spark, tables_dir), list(customers_spec().steps))


def shoppers_required_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row, tagged when customer_id, first_name or email is blank."""
    return required_check(_shoppers(spark, tables_dir), ["customer_id", "first_name", "email"])


def shoppers_unique_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row, tagged when an earlier row (by file and line) has the same exact id."""
    return unique_check(_shoppers(spark, tables_dir), ["customer_id"], ["landing_file", "line_no"])


def shoppers_check_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row with the reason of the first failed check of the customers chain."""
    return check_chain(_shoppers(spark, tables_dir), list(customers_spec().checks))


def shoppers_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected customer rows per check of the customers chain, and in total."""
    return reject_counts(shoppers_check_chain(spark, tables_dir))


def shoppers_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer rows with load time, source file and batch id (fixed time and batch)."""
    return lineage_columns(_shoppers(spark, tables_dir), LINEAGE_BATCH_ID, LINEAGE_LOADED_AT)


def products_layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write active products to the silver layer and the others to bronze, then read silver."""
    layers = DatasetLayers.under(work_dir(spark, "products_layer_scan"), "products")
    products = read_table(spark, tables_dir, "catalog_products")
    active = F.col("is_active") == "true"
    layer_overwrite(products.where(active), layers, "silver")
    layer_overwrite(products.where(~active | F.col("is_active").isNull()), layers, "bronze")
    return layer_scan(spark, layers, "silver")
