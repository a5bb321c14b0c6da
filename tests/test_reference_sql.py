"""Every job with a reference statement returns the statement's rows, on the regular tables and
on the small tables full of NULLs, repeats and repeated keys."""

import os

import pytest

from compare import diff, duck
from shopsnap.jobs import builds, landing, landing_sql, layers_sql, reporting, reporting_sql, versions, versions_sql

CASES = {
    "silver_products": (builds.silver_products, layers_sql.SILVER_PRODUCTS_SQL),
    "silver_users": (builds.silver_users, layers_sql.SILVER_USERS_SQL),
    "silver_cart_items": (builds.silver_cart_items, layers_sql.SILVER_CART_ITEMS_SQL),
    "silver_carts": (builds.silver_carts, layers_sql.SILVER_CARTS_SQL),
    "silver_violations": (builds.silver_violations, layers_sql.SILVER_VIOLATIONS_SQL),
    "product_lifetime": (reporting.product_lifetime, layers_sql.PRODUCT_LIFETIME_SQL),
    "bronze_volumes": (reporting.bronze_volumes, layers_sql.BRONZE_VOLUMES_SQL),
    "gold_dim_products": (builds.gold_dim_products, layers_sql.GOLD_DIM_PRODUCTS_SQL),
    "gold_dim_users": (builds.gold_dim_users, layers_sql.GOLD_DIM_USERS_SQL),
    "gold_fact_cart_items": (builds.gold_fact_cart_items, layers_sql.GOLD_FACT_CART_ITEMS_SQL),
    "gold_sales_by_category_month": (builds.gold_sales_by_category_month,
                                     layers_sql.GOLD_SALES_BY_CATEGORY_MONTH_SQL),
    "gold_sales_by_region_month": (builds.gold_sales_by_region_month, layers_sql.GOLD_SALES_BY_REGION_MONTH_SQL),
    "gold_product_price_history": (builds.gold_product_price_history, layers_sql.GOLD_PRODUCT_PRICE_HISTORY_SQL),
    "gold_build": (builds.gold_build, layers_sql.GOLD_BUILD_COUNTS_SQL),
    "recent_products": (reporting.recent_products, reporting_sql.RECENT_PRODUCTS_SQL),
    "recent_users": (reporting.recent_users, reporting_sql.RECENT_USERS_SQL),
    "recent_cart_items": (reporting.recent_cart_items, reporting_sql.RECENT_CART_ITEMS_SQL),
    "product_catalog": (reporting.product_catalog, reporting_sql.PRODUCT_CATALOG_SQL),
    "customer_directory": (reporting.customer_directory, reporting_sql.CUSTOMER_DIRECTORY_SQL),
    "recent_fact_lines": (reporting.recent_fact_lines, reporting_sql.RECENT_FACT_LINES_SQL),
    "category_month_report": (reporting.category_month_report, reporting_sql.CATEGORY_MONTH_REPORT_SQL),
    "region_month_report": (reporting.region_month_report, reporting_sql.REGION_MONTH_REPORT_SQL),
    "sales_trend_view": (reporting.sales_trend_view, reporting_sql.SALES_TREND_VIEW_SQL),
    "cross_domain_lines": (reporting.cross_domain_lines, reporting_sql.CROSS_DOMAIN_LINES_SQL),
    "top_customers": (reporting.top_customers, reporting_sql.TOP_CUSTOMERS_SQL),
    "revenue_by_category_region": (reporting.revenue_by_category_region,
                                   reporting_sql.REVENUE_BY_CATEGORY_REGION_SQL),
    "category_price_profile": (reporting.category_price_profile, reporting_sql.CATEGORY_PRICE_PROFILE_SQL),
    "customer_360": (reporting.customer_360, reporting_sql.CUSTOMER_360_SQL),
    "monthly_revenue_trend": (reporting.monthly_revenue_trend, reporting_sql.MONTHLY_REVENUE_TREND_SQL),
    "price_movers": (reporting.price_movers, reporting_sql.PRICE_MOVERS_SQL),
    "category_revenue_delta": (reporting.category_revenue_delta, reporting_sql.CATEGORY_REVENUE_DELTA_SQL),
    "path_metadata": (landing.path_metadata, landing_sql.PATH_METADATA_SQL),
    "raw_zone_readiness": (landing.raw_zone_readiness, landing_sql.RAW_ZONE_READINESS_SQL),
    "detect_new_objects": (landing.detect_new_objects, landing_sql.DETECT_NEW_OBJECTS_SQL),
    "expand_ingest_requests": (landing.expand_ingest_requests, landing_sql.EXPAND_INGEST_REQUESTS_SQL),
    "route_responses": (landing.route_responses, landing_sql.ROUTE_RESPONSES_SQL),
    "dedupe_payloads": (landing.dedupe_payloads, landing_sql.DEDUPE_PAYLOADS_SQL),
    "backfill_cart_snapshots": (landing.backfill_cart_snapshots, landing_sql.BACKFILL_CART_SNAPSHOTS_SQL),
    "version_history": (versions.version_history, versions_sql.VERSION_HISTORY_SQL),
    "read_at_version": (versions.read_at_version, versions_sql.READ_AT_VERSION_SQL),
    "read_at_timestamp": (versions.read_at_timestamp, versions_sql.READ_AT_TIMESTAMP_SQL),
    "read_branch": (versions.read_branch, versions_sql.READ_BRANCH_SQL),
    "append_branch_version": (versions.append_branch_version, versions_sql.APPEND_BRANCH_VERSION_SQL),
    "add_catalog_column": (versions.add_catalog_column, versions_sql.ADD_CATALOG_COLUMN_SQL),
    "late_deliveries": (landing.late_deliveries, landing_sql.LATE_DELIVERIES_SQL),
    "price_band_mix": (reporting.price_band_mix, reporting_sql.PRICE_BAND_MIX_SQL),
}

# Reports whose order is part of the result.
ORDERED = {
    "recent_products", "recent_users", "recent_cart_items", "product_catalog", "customer_directory",
    "recent_fact_lines", "category_month_report", "region_month_report", "cross_domain_lines",
    "top_customers", "revenue_by_category_region", "category_price_profile", "monthly_revenue_trend",
    "price_movers", "category_revenue_delta", "bronze_volumes", "version_history", "late_deliveries",
    "price_band_mix",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    job, sql = CASES[name]
    report = diff(job(spark, folder), duck(folder), sql, ordered=name in ORDERED)
    assert report is None, report
