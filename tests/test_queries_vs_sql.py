"""Every query with a stated SQL answer gives the same rows as that SQL run by DuckDB, on the
regular tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sluice.plans import (
    addresses, customers, expected_sql as X, gold, history, integrity, items, landing, operators, orders, products, sales,
)
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    (customers.trim_and_normalize_email, X.TRIM_AND_NORMALIZE_EMAIL_SQL),
    (customers.phone_postal_normalization, X.PHONE_POSTAL_SQL),
    (customers.quarantine_customers, X.QUARANTINE_CUSTOMERS_SQL),
    (customers.silver_refine_customers, X.SILVER_REFINE_CUSTOMERS_SQL),
    (customers.bad_record_gate_customers, X.BAD_RECORD_GATE_CUSTOMERS_SQL),
    (customers.silver_restart_after_failure, X.SILVER_REFINE_CUSTOMERS_SQL),
    (customers.customer_current_upsert, X.CUSTOMER_CURRENT_UPSERT_SQL),
    (customers.customer_daily_merge, X.CUSTOMER_DAILY_MERGE_SQL),
    (customers.customer_history_scd2, X.CUSTOMER_HISTORY_SQL),
    (customers.column_profile_customers, X.COLUMN_PROFILE_CUSTOMERS_SQL),
    (customers.email_validity_report, X.EMAIL_VALIDITY_REPORT_SQL),
    (orders.required_check_order_headers, X.REQUIRED_CHECK_ORDER_HEADERS_SQL),
    (orders.standardize_order_status, X.STANDARDIZE_ORDER_STATUS_SQL),
    (orders.parse_timestamps_orders, X.PARSE_TIMESTAMPS_ORDERS_SQL),
    (orders.silver_refine_orders, X.SILVER_REFINE_ORDERS_SQL),
    (orders.order_current_status, X.ORDER_CURRENT_STATUS_SQL),
    (orders.silver_orders_upsert, X.ORDER_CURRENT_STATUS_SQL),
    (orders.order_status_durations, X.ORDER_STATUS_DURATIONS_SQL),
    (orders.order_status_funnel, X.ORDER_STATUS_FUNNEL_SQL),
    (orders.order_value_reconciliation, X.ORDER_VALUE_RECONCILIATION_SQL),
    (items.silver_refine_order_items, X.SILVER_REFINE_ORDER_ITEMS_SQL),
    (items.reject_counts_order_items, X.REJECT_COUNTS_ORDER_ITEMS_SQL),
    (items.custom_rules_order_items, X.CUSTOM_RULES_ORDER_ITEMS_SQL),
    (items.unique_check_hot_product, X.UNIQUE_CHECK_HOT_PRODUCT_SQL),
    (items.repeated_item_deliveries, X.REPEATED_ITEM_DELIVERIES_SQL),
    (items.late_arrivals_daily, X.LATE_ARRIVALS_DAILY_SQL),
    (items.fact_order_items_gold, X.FACT_ORDER_ITEMS_SQL),
    (products.product_price_parse, X.PRODUCT_PRICE_PARSE_SQL),
    (products.category_paths, X.CATEGORY_PATHS_SQL),
    (products.dim_products_gold, X.DIM_PRODUCTS_SQL),
    (products.cleanse_chain_products, X.CLEANSE_CHAIN_PRODUCTS_SQL),
    (sales.daily_revenue_by_root_category, X.DAILY_REVENUE_BY_ROOT_CATEGORY_SQL),
    (sales.top_products_by_revenue, X.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.customer_lifetime_value, X.CUSTOMER_LIFETIME_VALUE_SQL),
    (sales.guest_vs_registered_sales, X.GUEST_VS_REGISTERED_SQL),
    (sales.brand_revenue_share, X.BRAND_REVENUE_SHARE_SQL),
    (sales.repeat_purchase_rate, X.REPEAT_PURCHASE_RATE_SQL),
    (sales.wishlist_current, X.WISHLIST_CURRENT_SQL),
    (sales.wishlist_conversion, X.WISHLIST_CONVERSION_SQL),
    (sales.signup_cohort_retention, X.SIGNUP_COHORT_RETENTION_SQL),
    (sales.customer_rfm_segments, X.CUSTOMER_RFM_SQL),
    (sales.dormant_customers, X.DORMANT_CUSTOMERS_SQL),
    (sales.co_purchase_pairs, X.CO_PURCHASE_PAIRS_SQL),
    (landing.malformed_landing_lines, X.MALFORMED_LANDING_LINES_SQL),
    (landing.landing_file_audit, X.LANDING_FILE_AUDIT_SQL),
    (integrity.orphan_references, X.ORPHAN_REFERENCES_SQL),
    (operators.shoppers_trimmed, X.SHOPPERS_TRIMMED_SQL),
    (operators.shoppers_email_normalized, X.SHOPPERS_EMAIL_NORMALIZED_SQL),
    (operators.shoppers_dates_parsed, X.SHOPPERS_DATES_PARSED_SQL),
    (operators.shoppers_gender_standardized, X.SHOPPERS_GENDER_STANDARDIZED_SQL),
    (operators.shoppers_cleansed, X.SHOPPERS_CLEANSED_SQL),
    (operators.shoppers_required_tagged, X.SHOPPERS_REQUIRED_TAGGED_SQL),
    (operators.shoppers_unique_tagged, X.SHOPPERS_UNIQUE_TAGGED_SQL),
    (operators.shoppers_check_chain, X.SHOPPERS_CHECK_CHAIN_SQL),
    (operators.shoppers_reject_counts, X.SHOPPERS_REJECT_COUNTS_SQL),
    (operators.products_layer_scan, X.PRODUCTS_LAYER_SCAN_SQL),
    (products.layer_overwrite_roundtrip, X.PRODUCTS_LAYER_SCAN_SQL),
    (history.sales_by_city_at_purchase, X.SALES_BY_CITY_SQL),
    (history.revenue_restatement_daily, X.REVENUE_RESTATEMENT_SQL),
    (gold.publish_gold_layers, X.PUBLISH_GOLD_SQL),
    (addresses.customer_address_standardization, X.ADDRESS_STANDARDIZATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, folder):
    from tests.conftest import data_dir

    path = data_dir(folder)
    actual = rows_of_spark(query(spark, path))
    expected = rows_of_duck(duck_for(path), sql)
    assert_same_rows(actual, expected)
